"""Build a suffix array with longest common prefixes (LCP) over many sequences by prefix doubling on DataFrames.

Successive passes give each suffix an order-preserving id, or name, for its first 1, 2, 4, ... symbols. A pass pairs
the suffix's current name with that of the suffix one prefix length ahead, then globally sorts and numbers the
distinct pairs. Sorting by the list of names is then equivalent to sorting the suffixes. A sequence drops out once
the prefix length covers it, so the passes shrink quickly.

To handle skewed symbols, only distinct pairs are sorted, and they are joined back with a salted join. Windows are
partitioned by document or by block of sorted suffixes, and cross-block windows process only one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
)

from marketloom.llm.corpus import Store
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join

SUFFIX_KEY = ["doc_id", "position"]

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_POSITION_BITS = 33


def assign_ordered_ids(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a ``name`` id that increases with ``sort_cols``. The sort key must be unique for deterministic retries."""
    return df.orderBy(*sort_cols).withColumn("name", monotonically_increasing_id())


def suffix_array(symbols: DataFrame, store: Store) -> DataFrame:
    """Add each suffix's 0-based ``rank``, its ``block`` of ranks, and its ``lcp`` length with the previous rank.

    ``symbols`` must have ``doc_id``, ``position`` and a non-negative ``symbol``. A sequence is a run of consecutive
    positions in one document, and suffixes never extend past the end of their sequence.
    """
    sorted_suffixes = store(
        assign_ordered_ids(_name_suffixes(symbols, store), ["names", *SUFFIX_KEY]),
        "ordered",
    )
    adjacent_pairs = store(_with_lcp_bounds(sorted_suffixes), "neighbours")
    return store(
        _with_lcp(adjacent_pairs).select(*symbols.columns, "rank", "block", "lcp"),
        "suffix_array",
    )


def lcp_intervals(suffixes: DataFrame, depth: int) -> DataFrame:
    """Add ``depth`` and ``interval``, the lowest rank whose suffix shares the row's first ``depth`` symbols."""
    start_rank = when(col("lcp") < depth, col("rank"))
    last_starts = suffixes.groupBy("block").agg(F.max(start_rank).alias("opener"))
    prior_starts = last_starts.select(
        "block", F.max("opener").over(_preceding_blocks_window()).alias("carried")
    )
    interval = coalesce(
        F.max(start_rank).over(Window.partitionBy("block").orderBy("rank")), "carried"
    )
    with_intervals = suffixes.join(broadcast(prior_starts), "block").withColumns(
        {"depth": lit(depth), "interval": interval}
    )
    return with_intervals.drop("carried")


def _name_suffixes(symbols: DataFrame, store: Store) -> DataFrame:
    """Add each suffix's prefix ids (``names``), ``length`` and preceding symbol in its sequence (``before``)."""
    position = col("position")
    doc_window = _document_window()
    sequence_window = Window.partitionBy("doc_id", "sequence")
    suffixes = symbols.withColumn(
        "sequence", position - row_number().over(doc_window)
    ).withColumns(
        {
            "length": F.max(position).over(sequence_window) - position + 1,
            "sequence_length": count("*").over(sequence_window),
            "before": when(
                lag(position).over(doc_window) == position - 1,
                lag("symbol").over(doc_window),
            ),
            "name": col("symbol"),
            "names": array().cast("array<long>"),
        }
    )
    finished = []
    span = 1
    pair_cols = ["first_half", "second_half"]
    while True:
        doubling_exprs = {
            "names": array_append("names", col("name")),
            "first_half": col("name"),
            "second_half": when(
                col("length") > span, lead("name", span).over(doc_window)
            ).otherwise(-1),
        }
        suffixes = store(
            suffixes.withColumns(doubling_exprs).drop("name", "sequence"),
            f"span_{span}",
        )
        finished.append(suffixes.filter(col("sequence_length") <= span))
        pending = suffixes.filter(col("sequence_length") > span)
        if pending.isEmpty():
            return union_all(finished).drop(*pair_cols, "sequence_length")
        suffixes = lookup_join(
            pending,
            assign_ordered_ids(pending.select(pair_cols).distinct(), pair_cols),
            pair_cols,
            salt_by=SUFFIX_KEY,
        )
        span *= 2


def _with_lcp_bounds(sorted_suffixes: DataFrame) -> DataFrame:
    """Add the ``rank``, the ``previous`` suffix, and the bounds ``at_least`` and ``at_most`` on their LCP length.

    If exactly the first k names match, the LCP length is at least 2**(k - 1) and less than 2**k.
    """
    suffix = struct(*SUFFIX_KEY, "names", "length", "before")
    blocks = sorted_suffixes.withColumn("block", shiftright("name", _POSITION_BITS))
    block_ends = blocks.groupBy("block").agg(
        count("*").alias("rows"), F.max("name").alias("name")
    )
    block_boundaries = blocks.join(broadcast(block_ends.drop("block")), "name").select(
        "block",
        coalesce(F.sum("rows").over(_preceding_blocks_window()), lit(0)).alias(
            "first_rank"
        ),
        lag(suffix).over(Window.orderBy("block")).alias("previous"),
    )
    block_window = Window.partitionBy("block").orderBy("name")
    ranked = blocks.join(broadcast(block_boundaries), "block").withColumns(
        {
            "rank": col("first_rank") + row_number().over(block_window) - 1,
            "previous": coalesce(lag(suffix).over(block_window), "previous"),
        }
    )
    matching_names = F.filter(
        "names", lambda name, level: name == get("previous.names", level)
    )
    upper_bound = F.pow(2, size(matching_names)).cast("long")
    min_length = least("length", "previous.length")
    bounds = {
        "at_least": least(shiftright(upper_bound, 1), min_length).cast("int"),
        "at_most": least(upper_bound - 1, min_length).cast("int"),
    }
    with_bounds = ranked.withColumns(bounds).drop("names", "name", "first_rank")
    return with_bounds.withColumn(
        "previous", col("previous").dropFields("names", "length")
    )


def _with_lcp(adjacent_pairs: DataFrame) -> DataFrame:
    """Compute the exact ``lcp`` within each row's bounds.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the two longer
    suffixes, which are also adjacent. Only the irreducible pairs are compared symbol by symbol, which takes
    O(n log n) rows in total (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    position = col("position")
    is_exact = col("at_least") == col("at_most")
    is_reducible = coalesce(col("before") == col("previous.before"), lit(False))

    shift = explode(sequence("at_least", col("at_most") - 1)).alias("shift")
    suffix = explode(
        array(struct(*SUFFIX_KEY), struct("previous.doc_id", "previous.position"))
    ).alias("suffix")
    positions_to_compare = (
        adjacent_pairs.filter(~is_exact & ~is_reducible)
        .select("rank", shift, suffix)
        .select(
            "rank",
            "shift",
            "suffix.doc_id",
            (col("suffix.position") + col("shift")).alias("position"),
        )
    )
    mismatches = (
        positions_to_compare.join(
            adjacent_pairs.select(*SUFFIX_KEY, "symbol"), SUFFIX_KEY
        )
        .groupBy("rank", "shift")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .groupBy("rank")
        .agg(F.min(when(col("differs"), col("shift"))).alias("mismatch"))
    )
    match_end = when(
        is_exact | ~is_reducible, position + coalesce("mismatch", "at_most")
    )
    lcp = last(match_end, ignorenulls=True).over(_document_window()) - position
    return adjacent_pairs.join(mismatches, "rank", "left").withColumn("lcp", lcp)


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("position")


def _preceding_blocks_window() -> WindowSpec:
    return Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
