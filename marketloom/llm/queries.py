"""Queries that run each corpus operator with its production parameters on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    struct,
)

from marketloom.llm import impact_search
from marketloom.llm.corpus import let, text_or_empty, split_words
from marketloom.llm.host_rules import apply_host_rules
from marketloom.llm.jaccard_join import near_duplicate_groups
from marketloom.llm.license_scan import scan_licenses
from marketloom.llm.line_dedup import remove_repeated_lines
from marketloom.llm.packing import pack_pieces
from marketloom.llm.quality_classifier import score_quality, train_quality_model
from marketloom.llm.source_mixing import mix_sources
from marketloom.llm.substring_dedup import remove_repeated_passages
from marketloom.llm.token_counts import count_tokens
from marketloom.llm.token_pieces import tokenize_into_pieces
from marketloom.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

MIN_QUALITY_SCORE = 0.3


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with vectors quantised to 1/64."""
    vectors = impact_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return impact_search.search(
        impact_search.build_index(vectors),
        vectors.filter(col("vec_id") % 20 == 0),
        k=20,
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    return apply_host_rules(
        read_table(spark, data_dir, "documents"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage of 20 or more words, and hash the remainder."""

    def count_and_hash(words: Column) -> Column:
        return struct(
            size(words).alias("words"), sha2(concat_ws(" ", words), 256).alias("sha256")
        )

    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return cleaned.withColumn(
        "kept", let(split_words(col("text")), count_and_hash)
    ).select(
        "doc_id",
        (col("kept.words") + col("n_removed")).alias("n_words"),
        "n_removed",
        col("kept.sha256").alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning the cleaned text and the removed runs."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "removed_runs", "text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 512-token context window."""
    docs = read_table(spark, data_dir, "documents")
    with_byte_counts = docs.select(
        "doc_id", octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    with_token_counts = count_tokens(
        with_byte_counts, _get_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    )
    return with_token_counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out 20% of the labels for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents transitively, at 75% Jaccard similarity over five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=5, min_percent=75
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their strictest terms, and the notices with their text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "terms", "notices"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights larger sources by the square root of their size."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "mix_position",
        "selected",
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into token pieces using the training tokenizer and sequence length."""
    return tokenize_into_pieces(
        docs,
        _get_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
