"""Tests for loads that quarantine invalid records. All file contents are synthetic, many deliberately malformed."""

import os
from collections import Counter
from decimal import Decimal

import pytest

from marketloom.ingest import queries
from marketloom.ingest.landing import read_landing_folder
from marketloom.ingest.load import load_tables
from marketloom.session import session_settings
from marketloom.sources.schemas import RAW_SCHEMAS
from marketloom.sources.tables import RawTables
from tests.support.compare import LARGE_DATA_SETTINGS, assert_rows, collect_rows
from tests.support.marketplace import at, landed, write_tables
from tests.support.plain_load import accepted_rows, validate_records


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that loads one table's files, numbered from 1, and returns accepted and rejected records."""

    def run_load(table, *contents):
        files = [
            landed(file_id, table, content)
            for file_id, content in enumerate(contents, start=1)
        ]
        landing_df = RawTables(
            spark, write_tables(tmp_path, landing_files=files[::-1])
        ).landing_files
        result = load_tables(landing_df, f"{tmp_path}/loaded", [table])
        return result.tables[table], result.quarantine.select(
            "file_id", "record_no", "reason", "record"
        )

    return run_load


@pytest.mark.parametrize(
    ("folder", "settings"),
    [("sample_dir", {}), ("awkward_dir", LARGE_DATA_SETTINGS), ("empty_dir", {})],
)
def test_load_matches_reference_implementation(
    spark, request, tmp_path, folder, settings
):
    data_dir = request.getfixturevalue(folder)
    records = validate_records(data_dir)
    with session_settings(spark, settings):
        result = load_tables(RawTables(spark, data_dir).landing_files, str(tmp_path))

    rejected_counts = Counter(record.table_name for record in records if record.reason)
    expected_audit = []
    for table in RAW_SCHEMAS:
        rows = accepted_rows(records, table)
        assert_rows(result.tables[table], rows)
        expected_audit.append(
            (
                table,
                len(rows),
                rejected_counts[table],
                "OK" if rows else "EMPTY - CHECK IMPORT",
            )
        )
    assert_rows(
        result.quarantine.drop("record"),
        [record[:4] for record in records if record.reason],
    )
    assert_rows(result.audit(), expected_audit)


def test_single_table_load_does_not_modify_other_tables(spark, sample_dir, tmp_path):
    records = validate_records(sample_dir)
    orders = queries.load_orders_csv(spark, sample_dir, str(tmp_path))
    reviews = queries.load_reviews_csv(spark, sample_dir, str(tmp_path))
    assert_rows(orders, accepted_rows(records, "raw_orders"))
    assert_rows(reviews, accepted_rows(records, "raw_order_reviews"))


def test_load_is_idempotent(spark, awkward_dir, tmp_path):
    audit = queries.load_raw_files(spark, awkward_dir, str(tmp_path)).collect()
    rejected_rows = collect_rows(
        queries.load_rejected_records(spark, awkward_dir, str(tmp_path))
    )
    assert len(rejected_rows) == sum(row.rejected_count for row in audit)
    assert all(
        RawTables(spark, str(tmp_path)).read(row.table_name).count() == row.row_count
        for row in audit
    )


def test_preserves_text_verbatim(load):
    long_comment = 'a "b",\n' * 50_000
    escaped = long_comment.replace('"', '""')
    content = f'header\r\n\r\n" r1 ",,5,"a\r\n\r\nb\\"," 😀""é""",2017-10-15 00:30:00,""\r\nr2,,,,"{escaped}",,'
    reviews, rejections = load("raw_order_reviews", content)
    first_row = (
        " r1 ",
        None,
        5,
        "a\r\n\r\nb\\",
        ' 😀"é"',
        at("2017-10-15 00:30"),
        None,
    )
    assert_rows(
        reviews, [first_row, ("r2", None, None, None, long_comment, None, None)]
    )
    assert_rows(rejections, [])


def test_rejects_values_that_fail_strict_type_validation(load):
    bad_numbers = [f"o,{number},,,,," for number in ("1.0", " 7", "2147483648", "x")]
    bad_timestamps = [
        f"o,1,,,{ts},,"
        for ts in ("2018-02-30 00:00:00", "2018-02-03", "2018-02-03T00:00:00")
    ]
    bad_amounts = [
        f"o,1,,,,{amount}," for amount in ("1e3", "100000000.00", "NaN", '"1,5"')
    ]
    bad_records = bad_numbers + bad_timestamps + bad_amounts
    items, rejections = load(
        "raw_order_items",
        "\n".join(["header", *bad_records, "o,-2147483648,,,,99999999.99,7"]),
    )
    assert_rows(
        items, [("o", -(2**31), None, None, None, Decimal("99999999.99"), Decimal(7))]
    )
    assert_rows(
        rejections,
        [
            (1, record_no, "bad_value", record)
            for record_no, record in enumerate(bad_records, start=1)
        ],
    )


def test_rounds_decimals_half_up_to_scale_and_rejects_overflow(load):
    items, rejections = load(
        "raw_order_items", "header\no,1,,,,1.005,-1.004\no,2,,,,99999999.995,"
    )
    assert_rows(
        items.select("price", "freight_value"), [(Decimal("1.01"), Decimal("-1.00"))]
    )
    assert [row.reason for row in rejections.collect()] == ["bad_value"]


def test_deduplication_keeps_first_valid_record_per_key(load):
    sellers, rejections = load(
        "raw_sellers", "h\ns1,short\n,1,,\ns1,2,,\nS1,3,,\n", "h\n\ns1,4,,\n"
    )
    assert_rows(sellers, [("s1", "2", None, None), ("S1", "3", None, None)])
    expected = [
        (1, 1, "field_count", "s1,short"),
        (1, 2, "null_key", ",1,,"),
        (2, 1, "repeated_key", "s1,4,,"),
    ]
    assert_rows(rejections, expected)


def test_landing_file_ids_follow_arrival_order(spark, tmp_path):
    for name, arrival_time in [
        ("raw_sellers/a.csv", 2000),
        ("raw_orders/b.csv", 1000),
        ("raw_orders/notes.txt", 0),
    ]:
        file = tmp_path / name
        file.parent.mkdir(exist_ok=True)
        file.write_text(f"é {file.name}", encoding="utf-8")
        os.utime(file, (arrival_time, arrival_time))
    landing_df = read_landing_folder(spark, str(tmp_path)).select(
        "file_id", "table_name", "content"
    )
    assert_rows(
        landing_df, [(1, "raw_orders", "é b.csv"), (2, "raw_sellers", "é a.csv")]
    )
