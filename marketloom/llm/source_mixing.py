"""Interleave sources to match target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. For a source of weight w, block j (0-based) is released
at slot floor(j / w) and due before slot ceil((j + 1) / w). Earliest-deadline-first scheduling meets every deadline,
so after any number of slots each source is less than one block from its exact share.

Weights are integer turn counts, so the schedule is periodic with their sum as its period. One period is computed on
the executors, and each block's slot is derived from it arithmetically. Sources stay in a DataFrame regardless of
cardinality. Only their distinct sizes are collected, and there are fewer than sqrt(2n) of those for n blocks.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    lit,
    row_number,
    shiftright,
    try_mod,
    xxhash64,
)

from marketloom.functions.numeric import coalesce_zero, safe_divide, integer_divide
from marketloom.llm.corpus import join_to_documents, deduplicate_by_key
from marketloom.llm.fair_schedule import (
    Groups,
    build_period_schedule,
    get_period_length,
    served,
)
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import with_running_totals
from marketloom.session import shuffle_partitions
from marketloom.sources.scratch import materialize

# Maximum sum of explicit weights. Weights derived from source sizes have no limit.
MAX_PERIOD = 2**16

_SHARDS_PER_TASK = 4


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None = None,
    block_documents: int = 4,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's position in a mix that interleaves ``source`` values in proportion to ``weights``.

    The added columns are the source's normalised ``weight``; the document's ``block`` within its source; that
    block's ``release``, ``deadline`` and ``slot``; ``mix_position``, the read order; and ``selected``. The mix ends
    when the first source is exhausted, and later documents are not selected. No document is used twice.

    ``weights`` are integers that sum to at most ``MAX_PERIOD`` after division by their GCD. Unlisted sources get
    weight 0 and no slot, and sources without documents are skipped. By default, each source's weight is its exact
    share of the ``tempered_quotas``, and all quotas are met before any source is exhausted. Sources up to the median
    size therefore keep every document, regardless of corpus size or the number of sources.

    Null is treated as a regular source, and deadline ties go to the larger source. Text does not affect the order.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep only the row with the greatest text.
    """
    if block_documents < 1 or not 0 <= exponent <= 1:
        raise ValueError(
            "block_documents must be positive, and exponent between 0 and 1."
        )
    docs = deduplicate_by_key(docs)
    # The prefix reserves the empty string for the null source, so joins don't need null-safe equality.
    source_key = coalesce(concat(lit("/"), col("source").cast("string")), lit(""))
    keys = docs.select("doc_id", source_key.alias("name"))
    num_blocks = integer_divide(
        col("count") + block_documents - 1, lit(block_documents)
    )
    sizes = materialize(
        keys.groupBy("name").count().withColumn("blocks", num_blocks), "source_sizes"
    )
    streams, groups = (
        _tempered_streams(sizes, exponent)
        if weights is None
        else _weighted_streams(sizes, weights)
    )
    return join_to_documents(
        docs,
        materialize(
            _schedule_blocks(keys, streams, groups, block_documents, seed), "mix"
        ),
    )


def tempered_quotas(
    size_histogram: Mapping[int, int], exponent: float
) -> dict[int, int]:
    """Map each source size in blocks to its block quota, given the number of sources of each size.

    Sources up to the median size contribute all their blocks. Above it, the quota scales with size to the power of
    ``exponent``. At the default of 0.5, a source 100 times the median size contributes 10 times as many blocks.
    """
    if not size_histogram:
        return {}
    sizes = sorted(size_histogram)
    cumulative_counts = list(accumulate(size_histogram[size] for size in sizes))
    median_size = sizes[
        bisect_left(cumulative_counts, (cumulative_counts[-1] + 1) // 2)
    ]
    return {
        size: min(size, round(median_size * (size / median_size) ** exponent))
        for size in sizes
    }


def earliest_deadline_first(weights: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period, given its weight in turns per period."""
    slots: list[list[int]] = [[] for _ in weights]
    for stream, _, slot in served(
        [(weight, 1) for weight in weights], 0, sum(weights), []
    ):
        slots[stream].append(slot)
    return slots


def _reduce_by_gcd(weights: list[int]) -> list[int]:
    divisor = math.gcd(*weights) or 1
    if min(weights, default=0) < 0 or sum(weights) > MAX_PERIOD * divisor:
        raise ValueError(
            f"Weights must not be negative, nor add up to more than {MAX_PERIOD} in lowest terms."
        )
    return [weight // divisor for weight in weights]


def _tempered_streams(sizes: DataFrame, exponent: float) -> tuple[DataFrame, Groups]:
    """Return each source's quota (``turns``) and index (``stream``, largest first), plus the stream groups."""
    size_histogram = dict(sizes.groupBy("blocks").count().collect())
    quotas = tempered_quotas(size_histogram, exponent)
    groups: dict[int, int] = {}
    for size in sorted(size_histogram, reverse=True):
        groups[quotas[size]] = groups.get(quotas[size], 0) + size_histogram[size]

    schema = pa.schema(dict.fromkeys(("blocks", "turns"), pa.int64()))
    quota_lookup = sizes.sparkSession.createDataFrame(
        pa.table([list(quotas), list(quotas.values())], schema=schema)
    )
    ranked = with_running_totals(sizes, [desc("count"), "name"], {"rank": lit(1)})
    streams = ranked.join(broadcast(quota_lookup), "blocks").withColumn(
        "stream", col("rank") - 1
    )
    return materialize(
        streams.select("name", "stream", "blocks", "turns"), "streams"
    ), list(groups.items())


def _weighted_streams(
    sizes: DataFrame, weights: Mapping[str | None, int]
) -> tuple[DataFrame, Groups]:
    """Build streams and groups like ``_tempered_streams``, for the sources listed in ``weights``."""
    weights = {
        "" if source is None else f"/{source}": weight
        for source, weight in weights.items()
    }
    source_keys = sizes.sparkSession.createDataFrame(
        pa.table({"name": pa.array(list(weights), pa.string())})
    )
    sources = sizes.join(broadcast(source_keys), "name", "left_semi").collect()
    sources.sort(key=lambda row: (-row["count"], row.name))
    turns = _reduce_by_gcd([weights[row.name] for row in sources])
    columns = [
        [row.name for row in sources],
        list(range(len(sources))),
        [row.blocks for row in sources],
        turns,
    ]
    schema = pa.schema(
        {"name": pa.string()} | dict.fromkeys(("stream", "blocks", "turns"), pa.int64())
    )
    return sizes.sparkSession.createDataFrame(pa.table(columns, schema=schema)), [
        (weight, 1) for weight in turns
    ]


def _number_within_source(keys: DataFrame, streams: DataFrame, seed: int) -> DataFrame:
    """Add each document's 0-based ``number`` within its source, ordered by id hash, and join its ``streams`` row.

    The hash range is split into shards so that even a very large source is numbered in parallel. Shard boundaries
    do not affect the result.
    """
    shard_bits = (_SHARDS_PER_TASK * shuffle_partitions(keys.sparkSession)).bit_length()
    id_hash = xxhash64(lit(seed), "doc_id")
    sharded = keys.withColumns(
        {"draw": id_hash, "shard": shiftright(id_hash, 64 - shard_bits)}
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("name").orderBy("shard")
    ) - col("count")
    shards = (
        sharded.groupBy("name", "shard")
        .count()
        .select("name", "shard", shard_offset.alias("before"))
    )
    shards = shards.join(streams, "name", "left")
    rank_in_shard = row_number().over(
        Window.partitionBy("name", "shard").orderBy("draw", "doc_id")
    )
    return sharded.join(shards, ["name", "shard"]).withColumn(
        "number", col("before") + rank_in_shard - 1
    )


def _schedule_blocks(
    keys: DataFrame, streams: DataFrame, groups: Groups, block_documents: int, seed: int
) -> DataFrame:
    """Assign documents to blocks and schedule the blocks using each stream's ``turns`` and ``blocks`` counts."""
    period = get_period_length(groups)
    schedule = materialize(build_period_schedule(keys.sparkSession, groups), "schedule")
    block, turns = col("block"), col("turns")
    turn = try_mod(block, turns).alias("turn")
    slot = integer_divide(block, turns) * period + col("period_slot")

    first_missing_blocks = streams.withColumnRenamed("blocks", "block").select(
        "*", turn
    )
    (cutoff_slot,) = (
        first_missing_blocks.join(schedule, ["stream", "turn"])
        .agg(coalesce_zero(F.min(slot)))
        .first()
    )

    doc_index = col("number")
    blocks = _number_within_source(keys, streams, seed).withColumn(
        "block", integer_divide(doc_index, lit(block_documents))
    )
    blocks = materialize(
        blocks.select("doc_id", "number", "block", "stream", "turns", turn), "blocks"
    )
    # Cast to decimal because block * period can overflow a 64-bit integer.
    scaled_block = block.cast("decimal(19,0)") * period
    return lookup_join(blocks, schedule, ["stream", "turn"], salt_by="doc_id").select(
        "doc_id",
        coalesce_zero(safe_divide(turns, lit(period))).alias("weight"),
        "block",
        integer_divide(scaled_block, turns).alias("release"),
        integer_divide(scaled_block + period + turns - 1, turns).alias("deadline"),
        slot.alias("slot"),
        (slot * block_documents + doc_index % block_documents).alias("mix_position"),
        coalesce(slot < cutoff_slot, lit(False)).alias("selected"),
    )
