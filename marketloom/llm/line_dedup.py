"""Deduplication of repeated runs of lines, using only built-in Spark operations.

Each line that occurs more than once gets an id, and documents become sequences of these ids, split at unique lines.
In the suffix array of those sequences, the occurrences of a repeated run are adjacent: they form an interval of ranks
whose longest common prefix (LCP) is at least the minimum run length. The interval's minimum LCP is the length of the
run that all occurrences share. The earliest occurrence is kept and later ones are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.llm.corpus import (
    WHITE_SPACE,
    attach_spans,
    merge_spans,
    deduplicate_by_key,
    total_span_length,
    stored_steps,
    remove_spans,
)
from marketloom.llm.suffix_array import (
    SUFFIX_KEY,
    lcp_intervals,
    assign_ordered_ids,
    suffix_array,
)
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join
from marketloom.sources.scratch import materialize

# Lines are identified by a pair of 64-bit hashes.
_FINGERPRINT = ["hash", "second_hash"]


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, long_line_chars: int = 50
) -> DataFrame:
    """Remove the lines found by ``repeated_line_runs`` and record their spans in ``removed_runs``.

    ``n_removed_lines`` counts the removed lines. A text without duplicates is unchanged, a fully duplicated one becomes
    empty and null stays null. Rows with a null ``doc_id`` are dropped, and rows sharing an id are deduplicated by
    keeping the greatest text.
    """
    docs = deduplicate_by_key(docs)
    docs_with_runs = attach_spans(
        docs, _find_repeated_line_runs(docs, min_lines, long_line_chars), "removed_runs"
    )
    runs = col("removed_runs")
    cleaned_text = when(
        size(runs) > 0, array_join(remove_spans(split("text", "\n"), runs), "\n")
    )
    return docs_with_runs.withColumns(
        {
            "text": cleaned_text.otherwise(col("text")),
            "n_removed_lines": total_span_length(runs),
        }
    )


def repeated_line_runs(
    docs: DataFrame, min_lines: int = 1, long_line_chars: int = 50
) -> DataFrame:
    """Return the maximal spans of lines covered by duplicates of earlier content.

    By default every later occurrence of a line is a duplicate regardless of length, since headers and footers are
    usually short. With a larger ``min_lines``, a duplicate must be a run of at least that many lines or a single line
    of at least ``long_line_chars`` characters, so an isolated short line such as "Yes." may recur. Occurrences are
    ordered by document id, then by position. Lines are trimmed before comparison, and blank lines neither count towards
    a run nor break it.

    Each row has ``doc_id``, the line numbers ``start`` (zero-based) and ``end`` (exclusive), and ``first_doc_id``, the
    earliest document containing part of the run.
    """
    return _find_repeated_line_runs(
        deduplicate_by_key(docs), min_lines, long_line_chars
    )


def _find_repeated_line_runs(
    docs: DataFrame, min_lines: int, long_line_chars: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be positive.")
    with stored_steps(docs.sparkSession, "lines") as store:
        lines = store(_explode_lines(docs), "lines")
        repeated_hashes = (
            lines.groupBy(_FINGERPRINT).count().filter(col("count") > 1).drop("count")
        )
        symbols = lookup_join(
            lines,
            assign_ordered_ids(repeated_hashes, _FINGERPRINT),
            _FINGERPRINT,
            "inner",
            salt_by=SUFFIX_KEY,
        )
        is_long = (col("chars") >= long_line_chars).alias("is_long")
        suffixes = suffix_array(
            symbols.select(*SUFFIX_KEY, col("name").alias("symbol"), "number", is_long),
            store,
        )

        starts_by_depth = {1: suffixes.filter("is_long"), min_lines: suffixes}
        interval_members = store(
            union_all(
                lcp_intervals(starts, depth)
                for depth, starts in starts_by_depth.items()
            ),
            "members",
        )
        run_length = F.min(when(col("lcp") >= col("depth"), col("lcp"))).alias(
            "run_lines"
        )
        intervals = interval_members.groupBy("depth", "interval").agg(
            run_length, F.min(struct(*SUFFIX_KEY)).alias("earliest")
        )
        occurrences = lookup_join(
            interval_members,
            store(intervals.dropna(), "intervals"),
            ["depth", "interval"],
            "inner",
            salt_by=SUFFIX_KEY,
        )
        duplicate_spans = occurrences.filter(
            struct(*SUFFIX_KEY) != col("earliest")
        ).select(
            "doc_id",
            col("position").alias("start"),
            (col("position") + col("run_lines")).alias("end"),
            col("earliest.doc_id").alias("first_doc_id"),
        )
        runs = merge_spans(duplicate_spans, F.min("first_doc_id").alias("first_doc_id"))
        return materialize(_map_to_line_numbers(runs, suffixes), "repeated_line_runs")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``position`` among non-blank lines and original line ``number``."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        hashes = xxhash64(line).alias("hash"), xxhash64(lit(1), line).alias(
            "second_hash"
        )
        return struct(line_number.alias("number"), length(line).alias("chars"), *hashes)

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    lines = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    return docs.select("doc_id", posexplode(lines).alias("position", "line")).select(
        *SUFFIX_KEY, "line.*"
    )


def _map_to_line_numbers(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert run boundaries from non-blank line positions to original line numbers."""
    start_lines = lines.select(
        "doc_id", col("position").alias("start"), col("number").alias("first_number")
    )
    end_lines = lines.select(
        "doc_id", (col("position") + 1).alias("end"), col("number").alias("last_number")
    )
    return (
        runs.join(start_lines, ["doc_id", "start"])
        .join(end_lines, ["doc_id", "end"])
        .select(
            "doc_id",
            col("first_number").alias("start"),
            (col("last_number") + 1).alias("end"),
            "first_doc_id",
        )
    )
