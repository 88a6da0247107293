"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that still fits. Its shortest piece is then replaced by the
best-fitting pair of unpacked pieces, if that leaves less unused capacity.

Pieces are hash-partitioned into groups of bounded size, each with a representative length distribution. A single
task packs each group using only keys and lengths. Partitioning wastes about half a sequence per group.
"""

import math
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketloom.llm.words import enumerate_runs, lengths_to_offsets
from marketloom.sources.scratch import materialize

_KEY = ["doc_id", "piece"]


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` so that every sequence is contiguous from offset 0.

    Every ``length`` must be between 1 and ``capacity``, or the job fails. The key (``doc_id``, ``piece``) must be
    non-null and unique, as produced by ``tokenize_into_pieces`` for documents with distinct ids. Ties in length are
    broken by that key, so the layout is deterministic. Empty input produces no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in ("length", *_KEY)])
        sequences = best_two_fit(group["length"].to_numpy(), capacity)
        lengths = np.concatenate(sequences)
        sequence_indices, positions = enumerate_runs(
            np.array([len(sequence) for sequence in sequences])
        )
        global_offsets = lengths_to_offsets(lengths)[:-1]
        length_order = np.argsort(lengths, kind="stable")
        offsets = (
            global_offsets - global_offsets[np.arange(len(positions)) - positions]
        )[length_order]
        sequence_ids = (
            sequence_indices[length_order] * num_groups + group["group"][0].as_py()
        )
        return pa.table(
            {name: group[name] for name in _KEY}
            | {"sequence_id": sequence_ids, "offset": offsets}
        )

    keys = pieces.select(*(col(name).cast("long") for name in (*_KEY, "length")))
    grouped = keys.withColumn("group", pmod(xxhash64(*_KEY), lit(num_groups))).groupBy(
        "group"
    )
    return pieces.join(
        grouped.applyInArrow(
            pack_group, "doc_id long, piece long, sequence_id long, offset long"
        ),
        _KEY,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered ``doc_ids`` and ``lengths`` and concatenated ``token_ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    pieces = col("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            pieces["doc_id"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
            aggregate(
                pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into bins that each sum to at most ``capacity``."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    unpacked = _LengthHistogram(lengths, capacity)
    bins = []
    while unpacked.lengths:
        bin_items, remaining = [], capacity
        while length := unpacked.longest_within(remaining):
            bin_items.append(unpacked.take(length))
            remaining -= length
        if (
            remaining
            and len(bin_items) > 1
            and sum(pair := unpacked.best_pair(remaining + bin_items[-1]))
            > bin_items[-1]
        ):
            unpacked.put_back(bin_items.pop())
            bin_items += map(unpacked.take, pair)
        bins.append(bin_items)
    return bins


class _LengthHistogram:
    """Counts of unpacked pieces by length. ``lengths`` lists those with a nonzero count in ascending order."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, capacity: int) -> int:
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum within ``capacity``, if any. Ties go to the most even pair."""
        lengths = np.flatnonzero(self._counts[:capacity])
        shorter = lengths[lengths <= capacity // 2][::-1]
        longer = lengths[np.searchsorted(lengths, capacity - shorter, side="right") - 1]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        return (
            (int(longer[sums.argmax()]), int(shorter[sums.argmax()]))
            if sums.any()
            else ()
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
