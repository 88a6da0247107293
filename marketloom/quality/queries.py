"""Entry points for data quality checks on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.quality import orders, tables
from marketloom.sources.tables import RawTables
from marketloom.warehouse.mart import Mart


def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table, flagging empty tables."""
    return tables.load_audit(RawTables(spark, data_dir).exports())


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate keys in the raw tables."""
    return tables.key_violations(RawTables(spark, data_dir).exports())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that reference a nonexistent order, customer, product, seller, zip prefix or category."""
    return tables.orphan_references(RawTables(spark, data_dir).exports())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and maximum string length of every raw column."""
    return tables.column_profile(RawTables(spark, data_dir).exports())


def text_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw string column that exceed its declared width."""
    return tables.text_width_violations(RawTables(spark, data_dir).exports())


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are out of sequence or inconsistent with their status."""
    return orders.timeline_anomalies(Mart(spark, data_dir).orders())


def review_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the view overstates monthly totals because of orders with multiple reviews."""
    return orders.review_fanout(
        Mart(spark, data_dir).orders(items=True, view_rows=True)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the revenue totals of the seller reports and the sales reports, step by step."""
    mart = Mart(spark, data_dir)
    return orders.revenue_reconciliation(mart.orders(view_rows=True), mart.raw.items)
