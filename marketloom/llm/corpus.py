"""Shared Spark helpers for corpus operators: deduplication, word splitting, spans and checkpointing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from marketloom.operators.selection import first_per_key
from marketloom.session import session_settings
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import write_table

# A word is a run of characters other than ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

Store = Callable[[DataFrame, str], DataFrame]


@contextmanager
def stored_steps(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to shared storage and returns it with its lineage truncated.

    If an executor is lost, only the current step is recomputed, and shuffle files from completed
    steps can be cleaned up immediately. The tables are available until the context exits.
    """
    step_ids = count()
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with working_folder(spark, purpose) as folder, session_settings(
        spark, cleanup_conf
    ):
        yield lambda df, name: write_table(df, folder, f"{next(step_ids)}_{name}")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row with the greatest ``content_col``.

    Operators that compare rows rely on the key being unique. If there are no duplicates, only keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    nested_df = df.select(col(key).alias("key"), struct("*").alias("row"))
    return first_per_key(
        nested_df, ["key"], [col("row")[content_col].desc(), to_json("row")]
    ).select("row.*")


def text_or_empty() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` in the schema that Python tasks expect."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on narrow per-document rows, for a size-independent plan that never sorts the texts.

    These rows grow with the corpus, and their compressed size on disk is a poor estimate of their broadcast size.
    """
    return df.hint("shuffle_hash")


def join_to_documents(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join ``attributes`` (at most one row per ``doc_id``) onto the documents. Unmatched documents get nulls."""
    added_cols = [name for name in attributes.columns if name != "doc_id"]
    docs, attributes = docs.drop(*added_cols).alias("docs"), hint_shuffle_hash(
        attributes
    ).alias("facts")
    joined_df = docs.join(attributes, col("docs.doc_id") == col("facts.doc_id"), "left")
    return joined_df.select("docs.*", *(f"facts.{name}" for name in added_cols))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(spans: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` spans, with ``aggregations`` per merged span."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("span")
    )


def attach_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add each document's ``spans`` as the sorted array ``output_col``, which is empty if it has none."""
    fields = [column for column in spans.columns if column != "doc_id"]
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*fields))).alias(output_col)
    )
    return join_to_documents(docs, spans_by_doc).withColumn(
        output_col, coalesce(output_col, array())
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of items covered by an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the elements of ``items`` covered by ``spans``, which must be disjoint, sorted and zero-based."""

    def concat_gaps(items: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(items))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
            )
        )

    return let(items, concat_gaps)
