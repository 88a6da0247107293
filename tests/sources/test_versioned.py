import shutil

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, raise_error

from marketloom.session import session_settings
from marketloom.sources.versioned import KeyedTable, VersionedTable
from tests.support.compare import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    create_df,
    physical_plan,
)

SCHEMA = "name string, version int"


def test_new_table_is_empty(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", SCHEMA)
    assert table.last_batch() is None
    assert_rows(table.read(), [])


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for batch_id, version in [(0, 1), (1, 2), (1, 3)]:
        table.append(create_df(spark, [("a", version)], SCHEMA), batch_id)
    assert_rows(table.read(), [("a", 1), ("a", 2)])
    assert_rows(table.read(before=1), [("a", 1)])


def test_batch_is_visible_only_after_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(create_df(spark, [("a", 1)], SCHEMA), 0)
    failing_df = spark.range(1).select(
        lit("b").alias("name"), raise_error(lit("stop")).cast("int").alias("version")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, 1)
    assert_rows(table.read(), [("a", 1)])
    table.replace(create_df(spark, [("b", 2)], SCHEMA), 1)
    assert_rows(table.read(), [("b", 2)])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["few changes", "many changes"]
)
@pytest.mark.parametrize(
    ("by_version", "winner"), [(False, 1), (True, 9)], ids=["last batch", "precedence"]
)
def test_upserts_before_and_after_new_snapshot(
    spark, tmp_path, settings, by_version, winner
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        "name",
        [desc("version")] if by_version else [],
        max_pending=2,
    )
    batches = [
        [("a", 9), ("b", 1)],
        [("a", 2)],
        [("c", 1)],
        [("c", 2)],
        [("a", 1), ("d", 1)],
    ]
    with session_settings(spark, settings):
        for batch_id, rows in enumerate(batches):
            table.upsert(create_df(spark, rows, SCHEMA), batch_id)
        superseded_dirs = table.superseded_folders()
        assert superseded_dirs == [
            f"{tmp_path}/batch-{batch_id:010d}-changes" for batch_id in range(4)
        ]
        for batch_dir in superseded_dirs:
            shutil.rmtree(batch_dir)
        assert_rows(table.read(), [("a", winner), ("b", 1), ("c", 2), ("d", 1)])
        assert_rows(
            table.read_keys(create_df(spark, [("a",), ("z",)], "name string")),
            [("a", winner)],
        )
        assert table.read(before=4).count() == 3


def test_small_upserts_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, "name", max_pending=1, by_hash=True
    )
    snapshot_df = spark.range(60_000).select(
        col("id").cast("string").alias("name"), F.hash("id").alias("version")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        table.replace(snapshot_df, 0)
    for batch_id in range(1, 5):
        table.upsert(
            create_df(spark, [("7", batch_id), (f"new {batch_id}", 0)], SCHEMA),
            batch_id,
        )
        table.clear_own_superseded()

    remaining_dirs = sorted(
        path.name.removeprefix("batch-000000000")
        for path in tmp_path.iterdir()
        if path.is_dir()
    )
    assert remaining_dirs == ["0-snapshot", "3-since-1", "4-changes", "4-since-1"]
    assert table.has_batch(2) and table.read().count() == 60_004
    result_df = table.read_keys(create_df(spark, [("7",), ("new 1",)], "name string"))
    assert_rows(result_df, [("7", 4), ("new 1", 0)])
    assert "PartitionFilters: [exists(" in physical_plan(result_df, "formatted")


def test_cleanup_preserves_batches_from_previous_runs(spark, tmp_path):
    for batch_id in range(3):
        table = VersionedTable(spark, str(tmp_path), SCHEMA)
        table.replace(create_df(spark, [("a", batch_id)], SCHEMA), batch_id)
        table.clear_own_superseded()
    assert table.superseded_folders() == [f"{tmp_path}/batch-{0:010d}-snapshot"]
