"""Entry points that build the warehouse from the raw tables in ``data_dir``.

Jobs that write output accept an ``output_dir``, which defaults to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketloom.operators.frames import literal_rows
from marketloom.operators.keys import check_key
from marketloom.sources.schemas import ORDER_COLUMNS
from marketloom.sources.scratch import new_scratch_path
from marketloom.sources.tables import RawTables
from marketloom.warehouse import incremental, monthly_metrics
from marketloom.warehouse.build import TABLES, Warehouse
from marketloom.warehouse.mart import Mart
from marketloom.warehouse.semantic import ORDER_METRICS_VIEW, define_view


def _rebuild_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table_name: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.rebuild(RawTables(spark, data_dir), [table_name])
    return warehouse.table(table_name)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the five dimension and two fact tables, and return row and key violation counts for each.

    If ``schema`` is given, the tables are also registered in the catalog.
    """
    checks = Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse"), schema
    ).rebuild(RawTables(spark, data_dir))
    rows = [
        (TABLES[name].label, check.row_count, check.bad_key_rows)
        for name, check in checks.items()
    ]
    return literal_rows(
        spark, rows, "table_name string, row_count bigint, bad_key_rows bigint"
    )


def dim_geolocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the location dimension: one centroid, city and state per zip prefix."""
    return _rebuild_table(spark, data_dir, output_dir, "dim_geolocation")


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with categories in English where a translation exists."""
    return _rebuild_table(spark, data_dir, output_dir, "dim_products")


def dim_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review dimension, keeping only the latest version of each review."""
    return _rebuild_table(spark, data_dir, output_dir, "dim_reviews")


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, used to look up each order's customer."""
    return _rebuild_table(spark, data_dir, output_dir, "dim_customer")


def dim_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seller dimension, with each seller's address."""
    return _rebuild_table(spark, data_dir, output_dir, "dim_sellers")


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension, from the first purchase date to the last."""
    return _rebuild_table(spark, data_dir, output_dir, "dim_date")


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order fact table: each order's value, delivery measures, flags and destination."""
    return _rebuild_table(spark, data_dir, output_dir, "fact_orders")


def fact_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the item fact table, one row per unit sold, and write its key violations alongside it."""
    return _rebuild_table(spark, data_dir, output_dir, "fact_order_items")


def fact_order_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the financial fact table, which reconciles order totals with payments."""
    return _rebuild_table(spark, data_dir, output_dir, "fact_order_financials")


def fact_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review fact table: the latest score of each reviewed order."""
    return _rebuild_table(spark, data_dir, output_dir, "fact_reviews")


def order_metrics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``vw_order_metrics``, the analyst-facing view of orders with their category, value and reviews."""
    return define_view(Mart(spark, data_dir).order_metrics(), ORDER_METRICS_VIEW)


def materialize_order_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Materialize the order metrics view, partitioned by purchase month, and summarize each partition.

    If ``month`` is given and the table exists, only that partition is refreshed. Otherwise all are rewritten.
    """
    mart = Mart(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "warehouse")
    metrics_df = (
        monthly_metrics.refresh_month(mart, target_dir, month)
        if month
        else monthly_metrics.write_all_months(mart, target_dir)
    )
    return monthly_metrics.summarize_months(metrics_df)


def merge_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored order table, resuming from any previous run."""
    raw = RawTables(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "warehouse")
    table = incremental.merge_orders(
        raw.orders, raw.order_updates, f"{target_dir}/current_orders"
    )
    return table.read().select(*ORDER_COLUMNS, col("update_id").alias("last_update_id"))


def refresh_fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored order fact table, rewriting only the orders that changed."""
    raw = RawTables(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'warehouse')}/current_fact_orders"
    fact_df = incremental.refresh_order_fact(
        raw.orders, raw.customers, raw.items, raw.order_updates, path
    ).read()
    check_key(fact_df, ["order_id"], "current_fact_orders", strict=True)
    return fact_df.select(
        "order_id",
        "order_status",
        "total_order_value",
        "actual_lead_time_days",
        "is_delivered",
        "is_canceled",
        "is_late_delivery",
        "customer_state",
        "origin",
    )
