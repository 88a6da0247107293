"""Read a directory of CSV files as a landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from marketloom.operators.ordering import with_running_totals
from marketloom.sources.scratch import materialize


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one row per file in ``<landing_dir>/<table name>/*.csv``, with the ``landing_files`` schema.

    Files are numbered by modification time, then path; this order determines which duplicate of a key is kept.
    Each file is read as a single value, so this suits many files of up to a few hundred megabytes. Read
    larger ones with ``marketloom.ingest.bulk.read_export``.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    files = reader.load(landing_dir)
    sort_cols = ["modificationTime", "path"]
    file_ids = with_running_totals(
        files.select(*sort_cols), sort_cols, {"file_id": lit(1)}
    ).select("path", "file_id")
    return files.join(materialize(file_ids, "file_numbers"), "path").select(
        "file_id",
        regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("table_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").cast("string"),
    )
