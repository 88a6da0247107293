import pytest
from pyspark.sql.functions import asc_nulls_last, col, min_by

from marketloom.operators.keys import (
    KeyCheck,
    KeyViolationError,
    find_key_violations,
    check_key,
)
from marketloom.operators.selection import first_per_key, sort_key, top_per_key
from tests.support.compare import assert_rows, create_df, physical_plan


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        [("a", 2), ("a", 1), ("a", 1), ("a", None), ("b", 7), (None, 3)],
        "name string, number int",
    )


def test_top_per_key_handles_duplicates_and_null_keys(rows):
    top_df = top_per_key(rows, ["name"], [asc_nulls_last("number")], 2)
    assert_rows(top_df, [("a", 1, 1), ("a", 1, 2), ("b", 7, 1), (None, 3, 1)])


def test_window_group_limit_is_applied_before_shuffle(rows):
    pre_shuffle_plan = physical_plan(first_per_key(rows, ["name"], ["number"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_sort_key_puts_nulls_last(rows):
    assert rows.agg(min_by("number", sort_key("name", -col("number")))).first()[0] == 2


def test_find_key_violations_labels_duplicate_and_null_keys(rows):
    expected = [("a", 1, 2, "repeated"), ("a", None, 1, "null"), (None, 3, 1, "null")]
    assert_rows(find_key_violations(rows, ["name", "number"]), expected)


def test_key_violations_are_logged_or_raised(rows, caplog):
    assert check_key(rows, ["name", "number"], "things") == KeyCheck(
        row_count=6, bad_key_rows=4
    )
    assert "things: 4 rows" in caplog.text
    with pytest.raises(KeyViolationError):
        check_key(rows, ["name", "number"], "things", strict=True)
    assert check_key(
        rows.filter("name = 'b'"), ["name"], "things", strict=True
    ) == KeyCheck(1, 0)
