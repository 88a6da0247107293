"""Streaming results match batch results regardless of arrival order or where a run is interrupted."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count

from marketloom.session import session_settings
from marketloom.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS
from marketloom.streaming import queries
from marketloom.streaming.job import read_stream
from marketloom.streaming.orders import StatusCounts
from marketloom.streaming.sales import StaticLookup
from marketloom.streaming.staging import FileStaging
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.marketplace import order, read_rows, update, write_part
from tests.support.plain_load import accepted_rows, validate_records
from tests.support.stops import interrupt_before_commit

# Maps each query to its streaming source tables and the output table whose commit is interrupted.
STREAMS = {
    "stream_dim_reviews": (["raw_order_reviews"], "dim_reviews"),
    "stream_daily_sales": (["raw_orders"], "daily_sales"),
    "stream_payment_matching": (
        ["raw_order_items", "raw_order_payments"],
        "settlements",
    ),
    "stream_order_status_counts": (["order_updates"], "status_counts"),
    "stream_rolling_late_rate": (["order_updates"], "late_rates"),
    "stream_stuck_shipments": (["order_updates"], "alerts"),
}


def run_with_failure_and_replay(
    spark, query, source_dir, work_dir, streamed_tables, failing_table
):
    """Feed ``streamed_tables`` in three shuffled parts, failing during the second batch and then replaying it."""
    data_dir = str(work_dir / "input")
    output_dir = str(work_dir / "output")
    tables = {name: read_rows(source_dir, name) for name in INPUT_SCHEMAS}
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        if name not in streamed_tables:
            write_part(data_dir, name, 0, rows)

    def ingest_part(part):
        for name in streamed_tables:
            write_part(data_dir, name, part, tables[name][part::3])
        return query(spark, data_dir, output_dir)

    ingest_part(0)
    with interrupt_before_commit(failing_table, 1), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        ingest_part(1)
    query(spark, data_dir, output_dir)
    # Simulate a failure after the batch was written but before Spark committed it to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (work_dir / "output/checkpoint/commits" / commit_file).unlink()
    return ingest_part(2)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_rows_failure_and_replay(
    spark, awkward_dir, tmp_path, name
):
    query = getattr(queries, name)
    assert_matches_sql(
        run_with_failure_and_replay(
            spark, query, awkward_dir, tmp_path, *STREAMS[name]
        ),
        query,
        awkward_dir,
    )


def test_each_file_is_staged_exactly_once(spark, awkward_dir, tmp_path):
    ledger = run_with_failure_and_replay(
        spark,
        queries.stream_load_files,
        awkward_dir,
        tmp_path,
        ["landing_files"],
        "ledger",
    )

    records = validate_records(awkward_dir, check_keys=False)
    counts = Counter((record.file_id, record.reason is None) for record in records)
    files = [
        (file["file_id"], file["table_name"])
        for file in read_rows(awkward_dir, "landing_files")
    ]
    known_files = [(file, table) for file, table in files if table in RAW_SCHEMAS]
    assert_rows(
        ledger,
        [
            (file, table, counts[file, True], counts[file, False])
            for file, table in known_files
        ],
    )

    job = FileStaging(spark, str(tmp_path / "output"))
    assert_rows(
        job.quarantine.read().drop("record"),
        [record[:4] for record in records if record.reason],
    )
    for name, table in job.staging.items():
        assert_rows(
            table.read().drop("file_id", "record_no"), accepted_rows(records, name)
        )


def test_running_stream_removes_order_from_previous_status_count(spark, tmp_path):
    write_part(
        tmp_path,
        "order_updates",
        0,
        [update(1, "2018-01-02", "2018-01-02", order("o1", "shipped"))],
    )
    write_part(
        tmp_path,
        "order_updates",
        1,
        [update(2, "2018-01-03", "2018-01-03", order("o1", "delivered"))],
    )
    job = StatusCounts(spark, f"{tmp_path}/job")
    streaming_query = job.start(
        read_stream(spark, str(tmp_path), "order_updates", max_batch_bytes=1),
        "1 second",
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert job.counts.last_batch() == 1
    assert_rows(job.result(), [("delivered", 1, 0)])


def test_alert_is_raised_using_feed_time_and_cleared_on_delivery(spark, tmp_path):
    steps = [
        (order("o1", "shipped", estimate="2018-01-10"), "2018-01-10", []),
        (order("o2", "shipped"), "2018-01-12 08:00", [("o1", 2)]),
        (order("o1", "delivered", estimate="2018-01-10"), "2018-01-11", []),
    ]
    for part, (updated_order, timestamp, expected_alerts) in enumerate(steps):
        write_part(
            tmp_path,
            "order_updates",
            part,
            [update(part, timestamp, timestamp, updated_order)],
        )
        alerts_df = queries.stream_stuck_shipments(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
        assert_rows(alerts_df.select("order_id", "days_overdue"), expected_alerts)


def test_running_stream_deletes_superseded_snapshots(spark, tmp_path):
    for part in range(4):
        write_part(
            tmp_path,
            "order_updates",
            part,
            [update(part, "2018-01-02", "2018-01-02", order(f"o{part}"))],
        )
    job = StatusCounts(spark, f"{tmp_path}/job")
    counts_df = job.catch_up(
        read_stream(spark, str(tmp_path), "order_updates", max_batch_bytes=1)
    )
    assert_rows(counts_df, [("delivered", 4, 0)])
    assert len(list((tmp_path / "job/status_counts").glob("batch-*-snapshot"))) == 2


def test_static_lookup_prunes_reads_and_reaggregates_only_when_source_changes(
    spark, tmp_path
):
    def build_lookup(row_count: int) -> StaticLookup:
        source_df = spark.range(row_count).select((col("id") % 8000).alias("key"))
        return StaticLookup(source_df, "key", count("*").alias("total"), str(tmp_path))

    batch_df = spark.range(1).toDF("key")
    settings = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        totals_by_key = dict(build_lookup(8000).rows_for(batch_df).collect())
        assert totals_by_key[0] == 1 and len(totals_by_key) < 2000
        files_before = set(tmp_path.rglob("*.parquet"))
        build_lookup(8000)
        assert set(tmp_path.rglob("*.parquet")) == files_before
        assert dict(build_lookup(8001).rows_for(batch_df).collect())[0] == 2
