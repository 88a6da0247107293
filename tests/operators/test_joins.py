import pytest
from pyspark.sql.functions import col, lit, when

from marketloom.operators.joins import hot_keys, lookup_join, prefilter_by_keys
from marketloom.operators.sizes import (
    is_broadcastable,
    materialize_unless_small,
    broadcast_if_source_small,
    ensure_parallelism,
)
from marketloom.session import session_settings
from tests.support.compare import (
    assert_rows,
    create_df,
    max_partition_rows,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame: a third of the keys are 0, a third are null, and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 2400, numPartitions=8).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return create_df(
        spark,
        [(key, f"name {key}") for key in (None, *range(1200))],
        "key long, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "right", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, rows, dimension, how):
    joined_df = lookup_join(rows, dimension, "key", how)
    assert "_salt" in physical_plan(joined_df)
    assert_rows(joined_df, collect_rows(rows.join(dimension, "key", how)))


def test_lookup_join_reduces_skew_from_hot_and_null_keys(as_if_large, rows, dimension):
    assert max_partition_rows(rows.join(dimension, "key", "left")) >= 800
    assert max_partition_rows(lookup_join(rows, dimension, "key")) < 650


def test_salt_column_distributes_single_partition_input(as_if_large, rows, dimension):
    joined_df = lookup_join(rows.coalesce(1), dimension, "key", salt_by="id")
    assert max_partition_rows(joined_df) < 500
    assert_rows(joined_df, collect_rows(rows.join(dimension, "key", "left")))


def test_right_lookup_preserves_key_that_is_hot_only_in_source(
    as_if_large, rows, dimension
):
    filtered_df = rows.filter(col("key") != 0)
    joined_df = lookup_join(filtered_df, dimension, "key", "right", keys_from=rows)
    assert_rows(joined_df, collect_rows(filtered_df.join(dimension, "key", "right")))


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert hot_keys(df, "key") == {32: [-1]}


def test_salt_count_scales_with_key_frequency(spark, as_if_large):
    key = (
        when(col("id") < 3000, -1).when(col("id") < 3700, -2).when(col("id") < 4000, -3)
    )
    df = spark.range(8000).select(key.otherwise(col("id")).alias("key"))
    assert hot_keys(df, "key") == {32: [-1], 8: [-2]}


def test_all_hot_keys_are_detected_with_many_shuffle_partitions(spark, as_if_large):
    df = spark.range(12_000).select((col("id") % 300).alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert sorted(hot_keys(df, "key")[8]) == list(range(300))


def test_composite_join_key_is_salted(as_if_large, rows, dimension):
    rows = rows.withColumn("part", col("id") % 2)
    dimension = dimension.withColumn("part", lit(0).cast("long"))
    joined_df = lookup_join(rows, dimension, ["key", "part"], salt_by="id")
    assert "_salt" in physical_plan(joined_df)
    assert_rows(joined_df, collect_rows(rows.join(dimension, ["key", "part"], "left")))


def test_prefilter_applies_only_when_keys_are_broadcastable(spark, rows):
    keys_df = create_df(spark, [(1,), (1,), (None,)], "key long")
    assert_rows(prefilter_by_keys(rows, keys_df, "key").select("id"), [(1,)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert prefilter_by_keys(rows, keys_df, "key") is rows


def test_small_aggregate_is_broadcastable_after_materialization(spark):
    totals_df = spark.range(5_000_000).groupBy((col("id") % 3).alias("key")).count()
    assert not is_broadcastable(totals_df)
    assert is_broadcastable(materialize_unless_small(totals_df, "totals"))


def test_broadcasts_only_when_source_is_small(spark):
    large_df = spark.range(10**9)
    assert "Broadcast" in physical_plan(
        large_df.join(broadcast_if_source_small(large_df, spark.range(5)), "id", "left")
    )
    assert "Broadcast" not in physical_plan(
        large_df.join(broadcast_if_source_small(large_df, large_df), "id", "left")
    )


def test_ensure_parallelism_repartitions_only_small_inputs(spark):
    assert "Exchange" in physical_plan(ensure_parallelism(spark.range(1000), "id"))
    assert "Exchange" not in physical_plan(
        ensure_parallelism(spark.range(10**13), "id")
    )
