"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last return
exactly the document columns. From the second stage on, rows with a null ``doc_id`` are dropped and the rest are
deduplicated by ``doc_id``, keeping the row with the greatest text. Nulls in other columns pass through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from marketloom.llm.corpus import WORD
from marketloom.llm.jaccard_join import drop_near_duplicates
from marketloom.llm.line_dedup import remove_repeated_lines
from marketloom.llm.packing import pack_pieces
from marketloom.llm.quality_classifier import score_quality, train_quality_model
from marketloom.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    read_table,
    training_pieces,
)
from marketloom.llm.source_mixing import mix_sources
from marketloom.sources.scratch import new_scratch_path
from marketloom.sources.tables import write_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    scored = score_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored.filter(col("score") >= MIN_QUALITY_SCORE).select(DOCUMENT_COLUMNS)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines. Recompute ``n_chars`` for changed documents and drop those left with no words."""
    changed = col("n_removed_lines") > 0
    return (
        remove_repeated_lines(docs)
        .filter(~changed | col("text").rlike(WORD))
        .withColumn("n_chars", when(changed, length("text")).otherwise(col("n_chars")))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample sources above the median size to square-root weights and return the selection in mix order."""
    return (
        mix_sources(docs)
        .filter("selected")
        .orderBy("mix_position")
        .select(DOCUMENT_COLUMNS)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, sequence and offset. Null text is treated as empty."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each to ``<output_dir>/<stage>.parquet`` and reading it back."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
