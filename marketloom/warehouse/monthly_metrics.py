"""The order metrics view, materialized as a table partitioned by purchase month.

``month`` arguments use the format ``yyyy-MM``; None selects orders with a null purchase timestamp.
"""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, count_distinct, lit

from marketloom.functions.numeric import money_total
from marketloom.functions.temporal import month_label
from marketloom.sources import files
from marketloom.sources.tables import table_path, write_table
from marketloom.warehouse.mart import Mart

TABLE_NAME = "order_metrics"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_all_months(mart: Mart, output_dir: str) -> DataFrame:
    """Overwrite and return the whole table, evaluating the view once.

    Rebalancing writes a small month as one file and splits a large month across as many tasks as needed.
    """
    metrics_df = _with_month(mart.order_metrics()).hint("rebalance", "purchase_month")
    return write_table(
        metrics_df, output_dir, TABLE_NAME, partition_by="purchase_month"
    )


def refresh_month(mart: Mart, output_dir: str, month: str | None) -> DataFrame:
    """Overwrite one month's partition and return the whole table. If no complete table exists, write all months.

    The write targets the partition directory directly, so a month with no remaining orders is cleared.
    """
    spark = mart.raw.spark
    path = table_path(output_dir, TABLE_NAME)
    month_filter = purchased_in(month)
    if not _is_write_complete(spark, output_dir):
        return write_all_months(mart, output_dir)
    metrics_df = mart.for_orders(month_filter).order_metrics()
    metrics_df.hint("rebalance").write.mode("overwrite").parquet(
        f"{path}/purchase_month={month or _NULL_PARTITION}"
    )
    return spark.read.schema(_with_month(metrics_df).schema).parquet(path)


def summarize_months(metrics_df: DataFrame) -> DataFrame:
    """Return the row count, distinct order count and total ``gmv`` for each month."""
    return metrics_df.groupBy("purchase_month").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("orders"),
        money_total("gmv").alias("gmv"),
    )


def purchased_in(month: str | None) -> Column:
    """Return a filter for raw orders purchased in ``month``, using a timestamp range to allow predicate pushdown."""
    purchase_ts = col("order_purchase_timestamp")
    if month is None:
        return purchase_ts.isNull()
    if not re.fullmatch(r"\d{4}-\d{2}", month):
        raise ValueError(f"A month reads like 2018-03, not {month!r}.")
    first_day = lit(date.fromisoformat(f"{month}-01"))
    return (purchase_ts >= first_day.cast("timestamp_ntz")) & (
        purchase_ts < add_months(first_day, 1).cast("timestamp_ntz")
    )


def _with_month(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumn("purchase_month", month_label("purchase_date"))


def _is_write_complete(spark: SparkSession, output_dir: str) -> bool:
    """Check for the ``_SUCCESS`` marker that Spark creates after a full table write."""
    return files.exists(spark, f"{table_path(output_dir, TABLE_NAME)}/_SUCCESS")
