"""Streaming upserts into the review dimension."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.sources.schemas import RAW_SCHEMAS
from marketloom.sources.versioned import KeyedTable, VersionedTable
from marketloom.streaming.job import StreamJob
from marketloom.warehouse.dimensions import dim_reviews, review_precedence


class ReviewDimension(StreamJob):
    """Maintains the latest version of each review, using the same precedence as the batch build.

    The table resolves conflicts between stored and incoming versions, so the stream is stateless
    and doesn't retain review comments in executor memory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = RAW_SCHEMAS["raw_order_reviews"]
        self.table = KeyedTable(
            spark, f"{folder}/dim_reviews", schema, "review_id", review_precedence()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(dim_reviews(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def replaced_tables(self) -> list[VersionedTable]:
        return [self.table]
