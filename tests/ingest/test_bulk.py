"""Tests for bulk loading trusted exports. All file contents are synthetic, and some are deliberately malformed."""

import csv

import pytest
from py4j.protocol import Py4JJavaError

from marketloom.ingest.bulk import BrokenQuotingError, load_exports, read_export
from marketloom.operators.keys import KeyViolationError
from marketloom.session import session_settings
from marketloom.sources.schemas import RAW_SCHEMAS
from tests.support.compare import assert_rows
from tests.support.marketplace import read_rows, write_exports, write_part


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_sample_tables_round_trip_through_csv(spark, sample_dir, tmp_path, line_ending):
    loaded_tables = load_exports(
        spark, write_exports(tmp_path, sample_dir, line_ending), f"{tmp_path}/raw"
    )
    for table in RAW_SCHEMAS:
        assert_rows(
            loaded_tables[table],
            [tuple(row.values()) for row in read_rows(sample_dir, table)],
        )


def test_reads_multiline_csv_split_across_partitions(spark, tmp_path):
    comments = [
        "plain",
        "two\nlines",
        '"\n\n"',
        "crlf\r\ninside,",
        'a "long" one\n' * 400,
        "\n",
    ]
    rows = [(f"r{i}", None, 3, None, comments[i % 6], None, None) for i in range(60)]
    with (tmp_path / "reviews.csv").open("w", newline="") as file:
        csv.writer(file).writerows([RAW_SCHEMAS["raw_order_reviews"].names, *rows, []])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert spark.read.text(file.name).rdd.getNumPartitions() > 20
        assert_rows(read_export(spark, file.name, "raw_order_reviews"), rows)


@pytest.fixture(params=["a", "a\nb"], ids=["one line", "several lines"])
def city(request):
    return request.param


def test_handles_blank_lines_headers_and_carriage_returns_consistently(
    spark, tmp_path, city
):
    (tmp_path / "first.csv").write_bytes(
        f'\n\r\na,b,c,d\r\ns0,1,"{city}",AA\r\n\ns1,,"x\ry",\na,b,c,d'.encode()
    )
    (tmp_path / "second.csv").write_bytes(f'a,"{city}",c,d\ns2,,,\n'.encode())
    expected = [
        ("s0", "1", city, "AA"),
        ("s1", None, "x\ry", None),
        ("a", "b", "c", "d"),
        ("s2", None, None, None),
    ]
    assert_rows(read_export(spark, str(tmp_path), "raw_sellers"), expected)


@pytest.mark.parametrize(
    ("bad_record", "error"),
    [
        ("s1,1,a", Py4JJavaError),
        ("s1,1,a,AA,x", Py4JJavaError),
        ("s0,,,", KeyViolationError),
        ('s1,1,"a,AA\ns2,,,', BrokenQuotingError),
    ],
)
def test_invalid_record_or_key_fails_load_and_preserves_existing_table(
    spark, tmp_path, city, bad_record, error
):
    write_part(tmp_path / "raw", "raw_sellers", 0, [{"seller_id": "old"}])
    (tmp_path / "raw_sellers.csv").write_text(
        f'a,b,c,d\ns0,1,"{city}",AA\n{bad_record}\n'
    )
    with pytest.raises(error):
        load_exports(spark, str(tmp_path), f"{tmp_path}/raw", ["raw_sellers"])
    assert [row["seller_id"] for row in read_rows(tmp_path / "raw", "raw_sellers")] == [
        "old"
    ]


def test_raises_when_span_between_stray_quotes_exceeds_max_record_bytes(
    spark, tmp_path
):
    (tmp_path / "sellers.csv").write_text(
        'a,b,c,d\ns0,1,5" high,AA\n' + "s,,,\n" * 100 + 's1,1,7" high,AA\n'
    )
    with pytest.raises(
        BrokenQuotingError, match="sellers.csv has a quote that stays open"
    ):
        read_export(spark, str(tmp_path), "raw_sellers", max_record_bytes=400)
