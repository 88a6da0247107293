"""Streaming ingestion of CSV landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from marketloom.ingest.load import QUARANTINE
from marketloom.ingest.records import (
    REJECTED_SCHEMA,
    parse_records,
    rejected,
    cast_valid_records,
)
from marketloom.session import run_concurrently
from marketloom.sources.schemas import LONG, RAW_SCHEMAS, schema_of
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import write_table
from marketloom.sources.versioned import VersionedTable
from marketloom.streaming.job import StreamJob

_RECORD_POSITION_SCHEMA = schema_of(file_id=LONG, record_no=LONG)


class FileStaging(StreamJob):
    """Appends valid records to their ``staging`` table and rejected ones to ``quarantine``. Keys aren't validated.

    Staged rows retain their file ID and record number. The result is the ledger of ingested files.
    It is written last, so any file it lists is fully staged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.staging = {
            name: VersionedTable(
                spark,
                f"{folder}/staging/{name}",
                StructType(schema.fields + _RECORD_POSITION_SCHEMA.fields),
            )
            for name, schema in RAW_SCHEMAS.items()
        }
        self.quarantine = VersionedTable(
            spark, f"{folder}/{QUARANTINE}", REJECTED_SCHEMA
        )
        self.ledger = VersionedTable(
            spark,
            f"{folder}/ledger",
            "file_id bigint, table_name string, accepted bigint, rejected bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("table_name").isin(*RAW_SCHEMAS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "staging") as work_dir:
            records = write_table(
                parse_records(batch_df), work_dir, "records", partition_by="table_name"
            )
            outputs = {
                table: cast_valid_records(records, name, *_RECORD_POSITION_SCHEMA.names)
                for name, table in self.staging.items()
            }
            outputs[self.quarantine] = rejected(records)
            run_concurrently(
                self.spark,
                lambda table: table.append(outputs[table], batch_id),
                outputs,
            )

            counts = records.groupBy("file_id").agg(
                count_if(col("reason").isNull()).alias("accepted"),
                count("reason").alias("rejected"),
            )
            self.ledger.append(
                batch_df.select("file_id", "table_name")
                .join(counts, "file_id", "left")
                .fillna(0),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.ledger.read()
