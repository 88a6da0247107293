"""Entry points that load the ``landing_files`` table in ``data_dir``.

Each accepts an optional ``output_dir``, which defaults to a new directory in the shared scratch space.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketloom.ingest.load import LoadResult, load_tables
from marketloom.sources.schemas import RAW_SCHEMAS
from marketloom.sources.scratch import new_scratch_path
from marketloom.sources.tables import RawTables


def _load(
    spark: SparkSession, data_dir: str, output_dir: str | None, tables: Iterable[str]
) -> LoadResult:
    return load_tables(
        RawTables(spark, data_dir).landing_files,
        output_dir or new_scratch_path(spark, "raw"),
        tables,
    )


def load_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all nine raw tables and report the accepted and rejected record counts for each."""
    return _load(spark, data_dir, output_dir, RAW_SCHEMAS).audit()


def load_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the order files, deduplicating by order and keeping the first record to arrive."""
    return _load(spark, data_dir, output_dir, ["raw_orders"]).tables["raw_orders"]


def load_reviews_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the review files, preserving comments verbatim, including line breaks."""
    return _load(spark, data_dir, output_dir, ["raw_order_reviews"]).tables[
        "raw_order_reviews"
    ]


def load_rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all files and list each quarantined record's source position and rejection reason."""
    return _load(spark, data_dir, output_dir, RAW_SCHEMAS).quarantine.drop("record")
