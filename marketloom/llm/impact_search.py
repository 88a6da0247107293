"""Exact top-k inner product search over an impact-ordered inverted index.

Each dimension has a posting list of vector values. A posting's impact is the bit length of its value, and postings
in a list with the same impact form a segment. Segments are processed score-at-a-time: in descending impact order
across all lists, updating one accumulator per candidate. After each impact level, the Cauchy-Schwarz inequality bounds
the contribution of the unread postings. A query terminates early once the bounds leave only a few top-k candidates,
which are then rescored in integer arithmetic.

The index is partitioned into shards and the queries into blocks, both of bounded size. Each task searches one shard
for one block and emits only the top k hits per query. Nothing is broadcast or collected.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    log2,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    transform,
    xxhash64,
)

from marketloom.llm.corpus import deduplicate_by_key
from marketloom.llm.words import enumerate_runs, run_starts
from marketloom.operators.selection import top_per_key
from marketloom.sources.scratch import materialize

# Rescoring up to this many candidates per result is cheaper than reading the next segments.
_RESCORED_PER_RESULT = 8
_QUERY_BATCH_SIZE = 128
_RESCORE_BATCH_VALUES = 2**20
# The accumulators are floating-point, so every bound is widened by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class ImpactIndex(NamedTuple):
    """``segments`` has one row per ``shard``, ``impact`` and ``dimension``, holding its (id, value) ``postings``."""

    segments: DataFrame
    shards: int


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantising each ``embedding`` component as ``floor(scale * x)``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by
    id, keeping the greatest embedding.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding").filter(is_finite),
        "vec_id",
        "embedding",
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, shard_vectors: int = 8192) -> ImpactIndex:
    """Index ``quantise`` output in shards of about ``shard_vectors`` vectors and materialize it to shared storage."""
    num_shards = max(1, math.ceil(vectors.count() / shard_vectors))
    components = vectors.select(
        "vec_id", posexplode_outer("vector").alias("dimension", "value")
    ).fillna(0)
    # Skip zero values except in dimension 0, so that its posting list includes every vector in the shard.
    postings = components.filter((col("value") != 0) | (col("dimension") == 0))
    impact = coalesce(floor(log2(F.abs(col("value").cast("double")))) + 1, lit(0))
    segments = postings.groupBy(
        _hash_partition_id("vec_id", num_shards).alias("shard"),
        impact.alias("impact"),
        "dimension",
    )
    segments = segments.agg(collect_list(struct("vec_id", "value")).alias("postings"))
    return ImpactIndex(materialize(segments, "impact_index"), num_shards)


def search(
    index: ImpactIndex, queries: DataFrame, k: int, block_queries: int = 2048
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding the query's own id.

    ``queries`` has the schema produced by ``quantise``. The output columns are ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, with ties broken by ascending id. A query with fewer than ``k`` candidates returns all of
    them, or no rows if it has none. Shorter vectors are zero-padded. The job fails if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    num_blocks = max(1, math.ceil(queries.count() / block_queries))
    segments = index.segments.withColumn("block", _explode_partition_ids(num_blocks))
    queries = queries.select(
        "vec_id",
        "vector",
        _hash_partition_id("vec_id", num_blocks).alias("block"),
        _explode_partition_ids(index.shards).alias("shard"),
    )

    def search_cogroup(segments: pa.Table, queries: pa.Table) -> pa.Table:
        if not segments.num_rows or not queries.num_rows:
            return _HITS_SCHEMA.empty_table()
        shard = Shard(segments, k)
        return pa.concat_tables(
            shard.search(batch)
            for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        )

    cogrouped = segments.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score long"
    )
    top_hits = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


class Shard:
    """In-memory index shard within a task. Segments with the same impact form a matrix for batched query scoring."""

    def __init__(self, segments: pa.Table, k: int):
        postings = segments["postings"].combine_chunks()
        segment_idx, _ = enumerate_runs(postings.value_lengths().to_numpy())
        impacts = segments["impact"].to_numpy()[segment_idx]
        dimensions = segments["dimension"].to_numpy()[segment_idx]
        ids, values = (field.to_numpy() for field in postings.flatten().flatten())
        ids, vector_idx = np.unique(ids, return_inverse=True)
        vectors = np.zeros((len(ids), dimensions.max() + 1), np.int64)
        impact_matrix = np.zeros(vectors.shape, np.int8)
        vectors[vector_idx, dimensions], impact_matrix[vector_idx, dimensions] = (
            values,
            impacts,
        )

        # Duplicate vectors tie on every query, so keep only the first k, plus one in case of a self-match.
        keep_mask = (
            _cumulative_counts(
                np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
            )
            <= k
        )
        self._k = k
        self._ids = ids[keep_mask]
        self._vectors = vectors[keep_mask]
        self._impact_of = impact_matrix[keep_mask]
        self._impacts = np.unique(impacts)[::-1]
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._unread = [
            np.linalg.norm(self._vectors * (self._impact_of < impact), axis=1)
            for impact in self._impacts
        ]

    def search(self, queries: pa.RecordBatch) -> pa.Table:
        """Return the top ``k`` hits in this shard for each query."""
        query_ids = queries["vec_id"].to_numpy()
        lengths = queries["vector"].value_lengths().to_numpy()
        num_dims = self._vectors.shape[1]
        weights = np.zeros((len(lengths), max(num_dims, lengths.max())), np.int64)
        weights[enumerate_runs(lengths)] = queries["vector"].flatten().to_numpy()
        weights = weights[:, :num_dims]

        query_idx, vector_idx, _ = self.possible_members(weights)
        not_self_match = query_ids[query_idx] != self._ids[vector_idx]
        query_idx, vector_idx = query_idx[not_self_match], vector_idx[not_self_match]
        batches = np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * num_dims // _RESCORE_BATCH_VALUES,
        )
        scores = np.concatenate(
            [
                (weights[query_idx[batch]] * self._vectors[vector_idx[batch]]).sum(1)
                for batch in batches
            ]
        )
        order = np.lexsort((vector_idx, -scores))
        top_k = order[_cumulative_counts(query_idx[order]) < self._k]
        return pa.table(
            [query_ids[query_idx[top_k]], self._ids[vector_idx[top_k]], scores[top_k]],
            _HITS_SCHEMA,
        )

    def possible_members(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query and vector indices of unpruned candidates, and the impact at which each query stopped."""
        weights = weights.astype(float)
        norms = np.linalg.norm(weights, axis=1)
        if norms.max() * self._norms.max() >= 2**63:
            raise OverflowError(
                "The vectors are too large for their inner products to fit 64 bits."
            )
        # Keep one extra result, since a query may match itself.
        num_results = min(self._k + 1, len(self._ids))
        active_queries = np.arange(len(weights))
        accumulators = np.zeros((len(weights), len(self._ids)))
        query_indices = []
        vector_indices = []
        stop_impacts = np.zeros(len(weights), int)

        for impact, residual_norms in zip(self._impacts, self._unread, strict=True):
            accumulators += (
                weights[active_queries]
                @ np.where(self._impact_of == impact, self._vectors, 0.0).T
            )
            margins = np.outer(
                norms[active_queries],
                residual_norms + _ROUNDING_TOLERANCE * self._norms,
            )
            thresholds = np.partition(accumulators - margins, -num_results, axis=1)[
                :, [-num_results]
            ]
            is_candidate = accumulators + margins >= thresholds
            finished = (
                is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * num_results
            ) | (impact == self._impacts[-1])
            row_idx, vector_idx = np.nonzero(is_candidate[finished])
            query_indices.append(active_queries[finished][row_idx])
            vector_indices.append(vector_idx)
            stop_impacts[active_queries[finished]] = impact
            active_queries = active_queries[~finished]
            accumulators = accumulators[~finished]
            if not len(active_queries):
                break
        return (
            np.concatenate(query_indices),
            np.concatenate(vector_indices),
            stop_impacts,
        )


def _cumulative_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), int)
    counts[order] = enumerate_runs(
        np.diff(run_starts(values[order]), append=len(values))
    )[1]
    return counts
