"""Skew-resistant joins that detect and salt hot keys."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketloom.operators.sizes import is_broadcastable
from marketloom.session import shuffle_partitions

# Session config: keys with fewer rows than this are never salted, even if they dominate a small table.
HOT_KEY_ROWS_SETTING = "spark.marketloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100
# A key is hot once it has half the average rows per task, so there are at most two per task.
_HOT_KEYS_PER_TASK = 2
# Salts are hash-partitioned, so several per task are needed for an even distribution.
_SALTS_PER_TASK = 8

ColumnNames = str | Sequence[str]


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: ColumnNames,
    how: Literal["left", "inner", "right", "left_semi", "left_anti"] = "left",
    *,
    salt_by: ColumnNames | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that is unique on ``key``, salting hot keys if needed.

    The result matches a regular join. If a side is within the session's broadcast threshold, a regular
    join is used and Spark decides whether to broadcast. Otherwise the join key is sampled for hot values,
    including null. Each hot key is salted in proportion to its row count, and only its dimension row is
    replicated across the salts. Composite keys must have the same column types on both sides.

    The salt is a hash of the ``salt_by`` columns (all columns by default). Prefer high-cardinality
    columns that are read anyway. The salt is deterministic, so task retries partition rows the same
    way and filters on the result are still pushed down to the scans. Rows with equal ``salt_by`` values
    stay in one partition, which adaptive query execution (AQE) can still split.

    If ``rows`` is expensive to compute, pass the source table of its keys as ``keys_from``, to be
    used for size estimation and sampling instead.
    """
    keys = _to_list(key)
    source = rows if keys_from is None else keys_from
    if is_broadcastable(source) or (how != "right" and is_broadcastable(dimension)):
        return rows.join(dimension, keys, how)
    keeps_null_keys = how in ("left", "left_anti")
    hot = hot_keys(source, keys, keeps_null_keys)
    if hot and how == "right" and source is not rows:
        # A salted right join drops unmatched replicas of a hot key, so the key must actually occur in ``rows``.
        hot = hot_keys(rows, keys, keeps_null_keys)
    if not hot:
        return rows.join(dimension, keys, how)
    return _salted_join(
        rows, dimension, keys, how, hot, _to_list(salt_by or rows.columns)
    )


def prefilter_by_keys(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Reduce ``rows`` ahead of a join with ``filter_df``, keeping at least those with a matching ``key``.

    If the keys of ``filter_df`` are broadcastable, a broadcast semi join drops the unmatched rows.
    Otherwise all rows are returned, since filtering would require the shuffle it is meant to avoid.
    """
    keys = filter_df.select(key)
    return (
        rows.join(broadcast(keys), key, "left_semi").select(rows.columns)
        if is_broadcastable(keys)
        else rows
    )


def hot_keys(
    rows: DataFrame, key: ColumnNames, with_null: bool = True
) -> dict[int, list]:
    """Sample ``key`` and return its hot values, grouped by the number of salts they need. Triggers a Spark job.

    Composite keys are returned as a hash of their columns.
    """
    spark = rows.sparkSession
    num_tasks = shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    values = rows.select(_join_key_value(_to_list(key)).alias("value"))
    sample = (values if with_null else values.dropna()).sample(fraction, seed=0)
    frequent_keys = (
        sample.groupBy("value").count().filter(col("count") >= min_rows * fraction)
    )
    candidates = frequent_keys.orderBy(desc("count")).take(
        _HOT_KEYS_PER_TASK * num_tasks
    )
    if not candidates:
        return {}
    sampled_rows_per_task = sample.count() / num_tasks
    hot: dict[int, list] = {}
    for value, count in candidates:
        if count * _HOT_KEYS_PER_TASK >= sampled_rows_per_task:
            hot.setdefault(
                2
                ** math.ceil(
                    math.log2(_SALTS_PER_TASK * count / sampled_rows_per_task)
                ),
                [],
            ).append(value)
    return hot


def _salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    hot: dict[int, list],
    salt_by: list[str],
) -> DataFrame:
    """Join on the key and a salt that is 0 for ordinary keys and 1 or more for hot ones."""
    key_value = _join_key_value(keys)
    num_salts = lit(0)
    for count, values in hot.items():
        is_hot = key_value.isin([lit(value) for value in values if value is not None])
        num_salts = when(
            is_hot | key_value.isNull() if None in values else is_hot, count
        ).otherwise(num_salts)
    row_salt = when(
        num_salts > 0, pmod(xxhash64(*salt_by), num_salts).cast("int") + 1
    ).otherwise(0)
    all_salts = sequence(least(num_salts, lit(1)), num_salts)

    salted_rows = rows.withColumns({"_salt": row_salt, "_matched": lit(True)})
    joined = salted_rows.join(
        dimension.withColumn("_salt", explode(all_salts)), [*keys, "_salt"], how
    )
    if how == "right":
        joined = joined.filter(col("_matched") | (col("_salt") == 0))
    return joined.drop("_salt", "_matched")


def _join_key_value(keys: list[str]) -> Column:
    return col(keys[0]) if len(keys) == 1 else xxhash64(*keys)


def _to_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
