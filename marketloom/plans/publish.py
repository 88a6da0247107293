"""Publish the 14 standard business reports from the stored warehouse as CSV."""

from pyspark.sql import DataFrame

from marketloom.plans.views import define_views
from marketloom.reports.standard import BUSINESS_REPORTS, ReportInputs
from marketloom.session import run_concurrently
from marketloom.sources.csv_files import export_csv
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import RawTables, write_table
from marketloom.warehouse.build import Warehouse

# The warehouse tables that the reports read.
REQUIRED_TABLES = (
    "dim_products",
    "dim_reviews",
    "dim_customer",
    "dim_sellers",
    "fact_orders",
    "fact_order_items",
)
# The order summary's widest columns, pruned because no standard report reads them from it.
_UNUSED_COLUMNS = ("order_id", "customer_id", "customer_city", "customer_zip")


def publish_reports(
    warehouse: Warehouse, raw: RawTables, output_dir: str
) -> dict[str, DataFrame]:
    """Create the views, overwrite each report's CSV export in ``output_dir`` and return the exports.

    The joins behind the order metrics view are materialized once into a staging table that all reports then scan.
    Payments have no warehouse table and are read from ``raw``.
    """
    define_views(warehouse)
    with working_folder(warehouse.spark, "publish") as work_dir:
        inputs = ReportInputs(warehouse, raw)
        inputs.orders = write_table(
            inputs.orders.drop(*_UNUSED_COLUMNS), work_dir, "order_summary"
        )

        def export_report(name: str) -> DataFrame:
            return export_csv(
                BUSINESS_REPORTS[name].for_readers(inputs), output_dir, name
            )

        return run_concurrently(warehouse.spark, export_report, BUSINESS_REPORTS)
