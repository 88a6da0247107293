"""Entry points that stream all available data in ``data_dir`` and return the stored result.

Rerunning with the same ``output_dir`` processes only new files.
If ``output_dir`` is omitted, the job starts over in a new folder in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.scratch import new_scratch_path
from marketloom.sources.tables import RawTables
from marketloom.streaming.job import read_stream
from marketloom.streaming.orders import RollingLateRate, StatusCounts, StuckShipments
from marketloom.streaming.reviews import ReviewDimension
from marketloom.streaming.sales import DailySales, PaymentMatching, union_order_amounts
from marketloom.streaming.staging import FileStaging


def stream_load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each landing file once and return its accepted and rejected record counts."""
    job = FileStaging(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(read_stream(spark, data_dir, "landing_files"))


def stream_dim_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews into the stored review dimension."""
    job = ReviewDimension(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(read_stream(spark, data_dir, "raw_order_reviews"))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new orders to the stored sales totals by day and customer state."""
    raw = RawTables(spark, data_dir)
    job = DailySales(
        spark, output_dir or new_scratch_path(spark, "stream"), raw.customers, raw.items
    )
    return job.catch_up(read_stream(spark, data_dir, "raw_orders"))


def stream_payment_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile incoming payments against order items to show which orders are paid in full."""
    items, payments = (
        read_stream(spark, data_dir, name)
        for name in ("raw_order_items", "raw_order_payments")
    )
    return PaymentMatching(
        spark, output_dir or new_scratch_path(spark, "stream")
    ).catch_up(union_order_amounts(items, payments))


def stream_order_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain order counts by current status from the change feed."""
    job = StatusCounts(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(read_stream(spark, data_dir, "order_updates"))


def stream_rolling_late_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the late delivery rate over seven-day sliding windows from the change feed."""
    job = RollingLateRate(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(read_stream(spark, data_dir, "order_updates"))


def stream_stuck_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the list of overdue in-transit shipments from the change feed."""
    job = StuckShipments(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(read_stream(spark, data_dir, "order_updates"))
