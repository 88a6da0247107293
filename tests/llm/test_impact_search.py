import math

import numpy as np
import pyarrow as pa
import pytest

from marketloom.llm.impact_search import Shard, build_index, quantise, search
from tests.support.compare import assert_rows, create_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def build_shard(spark, vectors: np.ndarray, k: int) -> Shard:
    vectors_df = create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    return Shard(build_index(vectors_df).segments.toArrow(), k)


def test_matches_brute_force_across_shards_and_blocks_with_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.integers(-40, 40, (200, 6)).tolist(),
        *rng.integers(-1, 2, (60, 6)).tolist(),
        *[[30] * 6] * 130,
    ]
    vectors += [[0] * 6, [], [5], [1] * 9, [2**28 + 1, 2**28], [2**28, 2**28 + 1]]
    vectors_df = quantise(
        create_df(
            spark,
            [
                (vec_id, list(map(float, vector)))
                for vec_id, vector in enumerate(vectors)
            ],
            SCHEMA,
        ),
        1,
    )
    result_df = search(
        build_index(vectors_df, shard_vectors=150), vectors_df, k=3, block_queries=200
    )
    assert_rows(result_df, brute_force(dict(enumerate(vectors)), 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (2, [0.26, 1.0]),
        (2, [0.0, 0.0]),
        (None, [1.0, 1.0]),
        (3, None),
    ]
    rows += [(4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [-math.inf, 1.0])]
    vectors_df = quantise(
        create_df(
            spark,
            [(*row, "x", "x") for row in rows],
            f"{SCHEMA}, vector string, shard string",
        ),
        4,
    )
    assert_rows(
        search(build_index(vectors_df), vectors_df, k=20),
        [(1, 1, 2, -2), (2, 1, 1, -2)],
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = quantise(create_df(spark, rows, SCHEMA), 64)
    assert search(build_index(vectors_df), vectors_df, k=5).collect() == []


def test_early_termination_prunes_candidates_without_losing_top_k(spark):
    vectors = np.random.default_rng(1).normal(0, 200, (1500, 16)).astype(np.int64)
    query_indices, candidates, stop_impacts = build_shard(
        spark, vectors, k=5
    ).possible_members(vectors[:50])
    assert stop_impacts.min() > 4
    assert len(query_indices) <= 50 * 48
    top_matches = np.argsort(-vectors[:50] @ vectors.T, axis=1)[:, :6]
    assert all(
        set(top_matches[query]) <= set(candidates[query_indices == query])
        for query in range(50)
    )


def test_raises_when_score_overflows_int64(spark):
    large_vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        build_shard(spark, large_vectors, k=1).search(
            pa.record_batch({"vec_id": [0], "vector": [large_vectors[0].tolist()]})
        )
