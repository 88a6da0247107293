"""Base classes and helpers for reading tables as streams and writing each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketloom.session import shuffle_partitions
from marketloom.sources import files
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.sources.tables import table_path
from marketloom.sources.versioned import KeyedTable, VersionedTable

_BATCH_BYTES_PER_TASK = 256 * 2**20


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read an input table as a stream using its declared schema, picking up new part files as they arrive.

    A backlog is processed in batches of ``max_batch_bytes``. The default scales with the number of shuffle partitions.
    """
    path = table_path(folder, table_name)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    batch_bytes = max_batch_bytes or _BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart.

    On restart, Spark replays the unfinished batch with the same batch ID. The tables skip batches
    that are already committed, and ``store`` reads their state prior to its batch, so a replay
    neither loses nor duplicates data.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, backed by Spark's state store."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def replaced_tables(self) -> list[VersionedTable]:
        """Return the tables whose superseded batches are cleaned up while the job runs."""
        return []

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``1 minute``). If omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)
        for table in self.replaced_tables():
            table.clear_own_superseded()


class UpsertJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The state store only advances when the batch is evaluated, so force evaluation with a no-op write.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_id)

    def replaced_tables(self) -> list[VersionedTable]:
        return [self.table]

    def result(self) -> DataFrame:
        return self.table.read()


def add_to_totals(
    table: VersionedTable, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the table's totals prior to ``batch_id`` with ``increments`` added per key."""
    previous_totals = table.read(before=batch_id)
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in previous_totals.dtypes
        if name not in keys
    )
    return previous_totals.unionByName(increments).groupBy(*keys).agg(*sums)
