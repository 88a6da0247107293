"""Entry points for the multi-step jobs.

Each takes an ``output_dir``, which defaults to a new directory in the shared scratch space. Jobs that build
a warehouse in the catalog generate a unique schema name unless ``schema`` is given.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.operators.frames import row_counts, union_all
from marketloom.plans import end_to_end
from marketloom.plans.append import IncrementalWarehouse
from marketloom.plans.publish import REQUIRED_TABLES, publish_reports
from marketloom.plans.views import define_views, summarize_views
from marketloom.reports.standard import BUSINESS_REPORTS, ReportInputs, standard_report
from marketloom.sources.schemas import ORDER_COLUMNS
from marketloom.sources.scratch import materialize, new_scratch_path, working_folder
from marketloom.sources.tables import RawTables
from marketloom.warehouse.build import STAR_SCHEMA, Warehouse
from marketloom.warehouse.incremental import merge_orders


def _build_warehouse(
    raw: RawTables,
    path: str | None,
    schema: str | None,
    tables: Iterable[str] = STAR_SCHEMA,
    **derived: DataFrame,
) -> Warehouse:
    path = path or new_scratch_path(raw.spark, "warehouse")
    schema = schema or f"marketloom_{uuid.uuid4().hex}"
    warehouse = Warehouse(raw.spark, path, schema)
    warehouse.rebuild(raw, tables, derived=derived)
    return warehouse


def publish_business_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Export the 14 standard reports, and count each export's rows.

    They are read from the warehouse in ``schema``, whose buckets spare the order fact a shuffle, or else from that
    in ``warehouse_dir``. With neither, a warehouse is built first.
    """
    base_dir = output_dir or new_scratch_path(spark, "published")
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir or f"{base_dir}/warehouse", schema)
    if not warehouse_dir and not schema:
        warehouse.rebuild(raw, REQUIRED_TABLES)
    return row_counts(
        publish_reports(warehouse, raw, f"{base_dir}/reports"), label="report_name"
    )


def report_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the warehouse, run each standard report on it, and union the values into one table for a dashboard."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(
        spark, schema=_build_warehouse(raw, output_dir, schema).schema
    )
    inputs = ReportInputs(warehouse, raw)
    inputs.share_orders()
    return union_all(
        report.as_cells(standard_report(name, warehouse, raw, inputs)).select(
            lit(name).alias("report_name"), "*"
        )
        for name, report in BUSINESS_REPORTS.items()
    )


def serve_warehouse_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Build the warehouse and its views, rebuild with the change feed applied, and summarize the views both times."""
    raw = RawTables(spark, data_dir)
    # The change feed doesn't affect geolocation, so aggregate that large table by zip prefix once for both builds.
    derived = {
        "dim_geolocation": materialize(
            STAR_SCHEMA["dim_geolocation"].derive(raw), "locations"
        )
    }
    warehouse = _build_warehouse(raw, output_dir, schema, **derived)
    define_views(warehouse)

    def snapshot_summary(stage: str) -> DataFrame:
        return materialize(
            summarize_views(warehouse).select(lit(stage).alias("stage"), "*"), stage
        )

    initial_summary = snapshot_summary("built")
    with working_folder(spark, "orders") as work_dir:
        merged_orders = (
            merge_orders(raw.orders, raw.order_updates, work_dir)
            .read()
            .select(*ORDER_COLUMNS)
        )
        warehouse.rebuild(raw.replacing(raw_orders=merged_orders), derived=derived)
    return initial_summary.unionByName(snapshot_summary("rebuilt"))


def append_landed_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landing files into stored copies of the raw and warehouse tables, and return all resulting orders.

    Later runs with the same ``output_dir`` load only new files.
    """
    raw = RawTables(spark, data_dir)
    warehouse = IncrementalWarehouse(
        raw, output_dir or new_scratch_path(spark, "warehouse")
    )
    warehouse.add_files(raw.landing_files)
    warehouse.check_keys()
    return warehouse.order_overview()


def run_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from landing files to exported reports. An interrupted run resumes at its unfinished stage."""
    return end_to_end.run(
        RawTables(spark, data_dir).landing_files,
        output_dir or new_scratch_path(spark, "run"),
    )
