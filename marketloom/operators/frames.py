"""Helpers to union and count multiple DataFrames in a single query plan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Return each table's ``row_count`` with its name in the ``label`` column, including empty tables."""
    return union_all(
        table.agg(lit(name).alias(label), count("*").alias("row_count"))
        for name, table in tables.items()
    )


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from one or more literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    structs = (struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.tvf.inline(array(*structs))
