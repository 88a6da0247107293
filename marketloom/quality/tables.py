"""Table-level checks: row counts, primary keys, referential integrity and column profiles.

A ``tables`` argument maps raw table names to DataFrames.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from marketloom.functions.rules import load_status
from marketloom.operators.frames import literal_rows, row_counts, union_all
from marketloom.operators.keys import find_key_violations
from marketloom.sources.schemas import TEXT_WIDTHS

# The raw columns that the warehouse uses as keys.
SOURCE_KEYS = {
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_reviews": ("review_id",),
    "raw_category_translation": ("product_category_name",),
}


class ForeignKey(NamedTuple):
    """A column that references the first column of the ``target`` table."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("raw_orders", "customer_id", "raw_customers"),
    ForeignKey("raw_order_items", "order_id", "raw_orders"),
    ForeignKey("raw_order_payments", "order_id", "raw_orders"),
    ForeignKey("raw_order_reviews", "order_id", "raw_orders"),
    ForeignKey("raw_order_items", "product_id", "raw_products"),
    ForeignKey("raw_order_items", "seller_id", "raw_sellers"),
    ForeignKey("raw_customers", "customer_zip_code_prefix", "raw_geolocation"),
    ForeignKey("raw_sellers", "seller_zip_code_prefix", "raw_geolocation"),
    ForeignKey("raw_products", "product_category_name", "raw_category_translation"),
)


def load_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count in descending order, with a status that flags empty tables."""
    audit = row_counts(tables).withColumn("status", load_status("row_count"))
    return audit.orderBy(desc("row_count"), "table_name")


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate ``SOURCE_KEYS`` values. ``item_no`` is the second column of the composite item key."""
    violations = union_all(
        find_key_violations(tables[name], key)
        .withColumnsRenamed(dict(zip(key, ("key_value", "item_no"), strict=False)))
        .withColumn("table_name", lit(name))
        for name, key in SOURCE_KEYS.items()
    )
    return violations.select(
        "table_name", "key_value", "item_no", "row_count", "problem"
    )


def orphan_references(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the rows where it is null and the rows with no match in the target table."""
    targets = dict.fromkeys(fk.target for fk in foreign_keys)
    return union_all(
        _count_orphans(
            tables, tables[target], [fk for fk in foreign_keys if fk.target == target]
        )
        for target in targets
    )


def _count_orphans(
    tables: Mapping[str, DataFrame],
    target: DataFrame,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Count nulls and orphans for all foreign keys that reference ``target``.

    A union and a single aggregation replace one join per foreign key, so the target is scanned
    once and hot keys are reduced to counts before the shuffle.
    """
    value = col("value")
    key_dfs = [target.select(col(target.columns[0]).alias("value"))]
    count_exprs, summaries = [], []
    for index, fk in enumerate(foreign_keys):
        key_dfs.append(
            tables[fk.table].select(
                col(fk.column).alias("value"), lit(index).alias("link_no")
            )
        )
        count_exprs.append(count_if(col("link_no") == index).alias(f"rows_{index}"))
        row_count = col(f"rows_{index}")
        is_orphan = value.isNotNull() & ~col("in_target") & (row_count > 0)
        summaries.append(
            struct(
                lit(f"{fk.table}.{fk.column}").alias("link"),
                F.sum(row_count).alias("row_count"),
                F.sum(when(value.isNull(), row_count)).alias("null_rows"),
                F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
                count_if(is_orphan).alias("orphan_values"),
            )
        )
    key_counts = (
        union_all(key_dfs)
        .groupBy(value)
        .agg(bool_or(isnull("link_no")).alias("in_target"), *count_exprs)
    )
    return key_counts.agg(inline(array(*summaries))).fillna(0)


def text_width_violations(
    tables: Mapping[str, DataFrame], widths: Mapping[str, int] = TEXT_WIDTHS
) -> DataFrame:
    """Count the rows that exceed each string column's ``max_width``, which Spark itself does not enforce."""

    def check_column(column: str) -> Column:
        violations = count_if(length(column) > widths[column]).alias("overlong_rows")
        return struct(
            lit(column).alias("column_name"),
            lit(widths[column]).alias("max_width"),
            violations,
        )

    def check_table(df: DataFrame) -> Column:
        return inline(
            array(*(check_column(column) for column in df.columns if column in widths))
        )

    return union_all(
        df.agg(lit(name).alias("table_name"), check_table(df))
        for name, df in tables.items()
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and, for strings, maximum length.

    Each table is scanned once and unpivoted, then aggregated by column and value, and finally by column.
    """
    data_types = list(
        dict.fromkeys(data_type for df in tables.values() for _, data_type in df.dtypes)
    )
    columns, unpivoted_dfs = [], []
    for name, df in tables.items():
        unpivoted_dfs.append(_unpivot_columns(df, len(columns), data_types))
        columns += [
            (index, name, column)
            for index, column in enumerate(df.columns, start=len(columns))
        ]

    is_null = reduce(and_, (col(data_type).isNull() for data_type in data_types))
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", *data_types)
        .agg(count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("string")).alias("max_length"),
        )
    )
    return (
        literal_rows(
            counts.sparkSession,
            columns,
            "column_no int, table_name string, column_name string",
        )
        .join(counts, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
    )


def _unpivot_columns(
    df: DataFrame, start_index: int, data_types: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_no`` and one value column per data type to avoid casting."""
    indices = lit(list(range(start_index, start_index + len(df.columns))))
    values = {data_type: lit(None).cast(data_type) for data_type in data_types}
    for index, (column, data_type) in enumerate(df.dtypes, start=start_index):
        values[data_type] = when(col("column_no") == index, col(column)).otherwise(
            values[data_type]
        )
    return (
        df.withColumn("column_no", explode(indices))
        .withColumns(values)
        .select("column_no", *data_types)
    )
