"""Test the block-wise ordering operators against the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from marketloom.operators.ordering import (
    BLOCK,
    assign_sorted_blocks,
    tile,
    with_quantile_buckets,
    with_lag_and_lead,
    with_running_totals,
)
from tests.support.compare import assert_rows, max_partition_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame where half the rows have key 20. Amounts include many ties and some nulls."""
    hash_bucket = pmod(F.hash("id"), lit(40))
    key = when(col("id") % 2 == 0, 20).otherwise(hash_bucket)
    return spark.range(1000).withColumns(
        {"key": key, "amount": when(hash_bucket > 3, hash_bucket % 7)}
    )


def test_running_totals(rows):
    order_by = [desc_nulls_last("amount"), "id"]
    totals_df = with_running_totals(
        rows, order_by, {"position": lit(1), "running": col("amount")}
    )
    global_window = Window.orderBy(*order_by)
    expected_df = rows.select(
        "id",
        row_number().over(global_window),
        F.sum("amount").over(global_window),
        rows.agg(F.sum("amount")).scalar(),
    )
    assert_rows(
        totals_df.select("id", "position", "running", "running_overall"),
        collect_rows(expected_df),
    )


def test_tile_matches_ntile_across_row_counts(spark):
    df = spark.range(1, 35).select(
        col("id").alias("rows"), explode(sequence(lit(1), "id")).alias("position")
    )
    ntile = F.ntile(10).over(Window.partitionBy("rows").orderBy("position"))
    assert all(
        actual == expected
        for actual, expected in df.select(tile("position", "rows", 10), ntile).collect()
    )


def test_hot_key_is_split_into_balanced_blocks(rows):
    blocks_df = assign_sorted_blocks(rows, ["key", "id"])
    assert blocks_df.filter("key = 20").select(BLOCK).distinct().count() >= 4
    assert max_partition_rows(blocks_df) < 200


@pytest.mark.parametrize("kept", ["true", "id % 97 < 3"], ids=["all rows", "few rows"])
def test_lag_and_lead_cross_block_boundaries(rows, kept):
    result_df = with_lag_and_lead(
        assign_sorted_blocks(rows, ["key", "id"]).filter(kept),
        "key",
        ["id"],
        col("amount"),
    )
    key_window = Window.partitionBy("key").orderBy("id")
    expected_cols = (
        function.over(key_window)
        for function in (row_number(), lag("amount"), lead("amount"))
    )
    assert_rows(
        result_df.select("id", "position", "previous", "next"),
        collect_rows(rows.filter(kept).select("id", *expected_cols)),
    )


def test_quantile_buckets_use_count_of_strictly_smaller_values(rows):
    bucketed_rows = with_quantile_buckets(
        rows, {"key_grade": col("key").cast("long"), "id_grade": col("id")}, 5
    ).collect()
    keys = [row.key for row in bucketed_rows]
    for row in bucketed_rows:
        assert row.key_grade == 1 + 5 * sum(key < row.key for key in keys) // 1000
        assert row.id_grade == 1 + row.id // 200
