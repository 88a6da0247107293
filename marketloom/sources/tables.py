"""Parquet table I/O. A table is stored at ``<folder>/<name>.parquet``, as one file or a directory of part files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate
from pyspark.sql.types import StringType

from marketloom.session import shuffle_partitions
from marketloom.sources.files import full_path
from marketloom.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table with ``rows``, creating the directory if needed, and read it back."""
    path = table_path(folder, name)
    rows.write.option("partitionOverwriteMode", "STATIC").parquet(
        path, "overwrite", partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_table(
    rows: DataFrame, folder: str, name: str, schema: str, bucket_by: str | None = None
) -> DataFrame:
    """Like ``write_table``, but also register the table in the catalog as ``<schema>.<name>``.

    The catalog stores the bucketing metadata, so later joins on ``bucket_by`` don't shuffle this table.
    """
    spark = rows.sparkSession
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)", {"schema": schema})
    writer = rows.write
    if bucket_by:
        num_buckets = shuffle_partitions(spark)
        writer = (
            rows.repartition(num_buckets, bucket_by)
            .write.bucketBy(num_buckets, bucket_by)
            .sortBy(bucket_by)
        )
    # Qualify the path, because the catalog would resolve a relative one against the schema's location.
    writer.saveAsTable(
        f"{schema}.{name}",
        "parquet",
        "overwrite",
        path=full_path(spark, table_path(folder, name)),
    )
    return spark.table(f"{schema}.{name}")


class RawTables:
    """Lazy reader for the input tables in one directory, using their explicit schemas.

    Strings are compared by code point unless a different ``collation`` is given, such as ``UTF8_LCASE``.
    """

    def __init__(self, spark: SparkSession, folder: str, collation: str | None = None):
        self.spark = spark
        self.folder = folder
        self.collation = collation
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read the table ``name``. Its files are listed once, so every call returns the same snapshot."""
        if name not in self._opened:
            schema = INPUT_SCHEMAS[name]
            table = self.spark.read.schema(schema).parquet(
                table_path(self.folder, name)
            )
            if self.collation:
                string_columns = [
                    field.name
                    for field in schema
                    if isinstance(field.dataType, StringType)
                ]
                table = table.withColumns(
                    {
                        column: collate(column, self.collation)
                        for column in string_columns
                    }
                )
            self._opened[name] = table
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "RawTables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        updated = RawTables(self.spark, self.folder, self.collation)
        updated._opened = self._opened | overrides
        return updated

    def exports(self) -> dict[str, DataFrame]:
        """Return the nine raw tables, keyed by name."""
        return {name: self.read(name) for name in RAW_SCHEMAS}

    @property
    def customers(self) -> DataFrame:
        return self.read("raw_customers")

    @property
    def geolocation(self) -> DataFrame:
        return self.read("raw_geolocation")

    @property
    def sellers(self) -> DataFrame:
        return self.read("raw_sellers")

    @property
    def products(self) -> DataFrame:
        return self.read("raw_products")

    @property
    def orders(self) -> DataFrame:
        return self.read("raw_orders")

    @property
    def items(self) -> DataFrame:
        return self.read("raw_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.read("raw_order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.read("raw_order_reviews")

    @property
    def translations(self) -> DataFrame:
        return self.read("raw_category_translation")

    @property
    def order_updates(self) -> DataFrame:
        return self.read("order_updates")

    @property
    def landing_files(self) -> DataFrame:
        return self.read("landing_files")
