"""Tests for data quality checks that have no SQL statement, verified against counts computed in Python."""

import pytest

from marketloom.quality import queries
from marketloom.sources.schemas import RAW_SCHEMAS
from tests.support.compare import assert_rows
from tests.support.marketplace import read_rows, write_tables


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_column_profile(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for table, schema in RAW_SCHEMAS.items():
        rows = read_rows(data_dir, table)
        for column in schema.names:
            values = [row[column] for row in rows if row[column] is not None]
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            expected.append(
                (
                    table,
                    column,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                    max_length,
                )
            )
    assert_rows(queries.raw_column_profile(spark, data_dir), expected)


def test_text_width_check_counts_characters_including_trailing_spaces(spark, tmp_path):
    sellers = [
        {"seller_id": "s" * 32, "seller_state": state}
        for state in ("ÉÉ", "AA ", "ABC", None)
    ]
    report = queries.text_width_check(
        spark, write_tables(tmp_path, raw_sellers=sellers)
    ).collect()
    assert {row.table_name for row in report} == set(RAW_SCHEMAS)
    assert [tuple(row) for row in report if row.overlong_rows] == [
        ("raw_sellers", "seller_state", 2, 2)
    ]
