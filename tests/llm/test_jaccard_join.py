import random
import string
from itertools import combinations

import pytest

from marketloom.llm.corpus import stored_steps
from marketloom.llm.jaccard_join import (
    SizeAwareJoin,
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    keeps_extra_columns,
    random_words,
    words,
)
from tests.support.compare import assert_rows, create_df

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts: list[str | None], width: int) -> list[tuple]:
    word_lists = [words((text or "").translate(LOWER_CASE)) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in word_lists
    ]
    components = list(range(len(shingle_sets)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and not left.isdisjoint(right)
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (
            i,
            len(shingles),
            components[i],
            shingle_sets.index(shingles) if shingles else i,
        )
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng: random.Random, sizes: list[int]) -> list[str]:
    """Generate a cluster of similar texts for each size by randomly deleting, appending and replacing words."""
    texts = []
    for size in sizes:
        cluster = [random_words(rng, size)]
        for _ in range(6):
            variant = rng.choice(cluster)[
                rng.randrange(size // 4 + 1) :
            ] + random_words(rng, rng.randrange(size // 4 + 2))
            cluster.append(
                [word if rng.random() > 0.01 else "changed" for word in variant]
            )
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "boundary"),
    [(5, 0), (1, 12), (2, 10**6)],
    ids=["lists", "both", "subsets"],
)
def test_matches_brute_force_at_any_size_boundary(spark, width, boundary):
    rng = random.Random(width)
    at_threshold = random_words(rng, 99 + width)
    below_threshold = random_words(rng, 99 + width)
    texts = (
        generate_near_duplicates(rng, [*range(1, 30), 60, 150])
        + EDGE_CASE_TEXTS * 2
        + ["A É", "a  É", "a é"]
    )
    texts += map(
        " ".join,
        [
            at_threshold,
            at_threshold[25:],
            below_threshold,
            below_threshold[26:],
            random_words(rng, 50_000),
        ],
    )
    assert_rows(
        near_duplicate_groups(corpus(spark, texts), width, boundary=boundary),
        brute_force(texts, width),
    )


def test_finds_all_similar_pairs_with_their_similarity(spark):
    texts = generate_near_duplicates(random.Random(9), [*range(1, 40), 90])
    sets = [set(text.split()) for text in texts]
    canonical_ids = [
        doc_id for doc_id, shingles in enumerate(sets) if sets.index(shingles) == doc_id
    ]
    scored = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    exact_duplicates = [
        (sets.index(shingles), doc_id, 1.0)
        for doc_id, shingles in enumerate(sets)
        if doc_id not in canonical_ids
    ]
    pairs = similar_pairs(corpus(spark, texts), shingle_words=1, boundary=15).collect()
    actual = [(*sorted(row[:2]), row.similarity) for row in pairs]
    assert_rows(actual, exact_duplicates + [pair for pair in scored if pair[2] >= 0.75])


def test_finds_all_pairs_in_dense_cluster_near_threshold(spark):
    rng = random.Random(4)
    sets = list(dict.fromkeys(frozenset(rng.sample(range(50), 40)) for _ in range(150)))
    scored = [
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    pairs_df = similar_pairs(
        corpus(spark, [" ".join(map(str, shingles)) for shingles in sets]),
        shingle_words=1,
    )
    assert_rows(pairs_df, [pair for pair in scored if pair[2] >= 0.75])


def test_groups_large_clusters_exactly_without_all_pairs_comparison(spark, as_if_large):
    rng = random.Random(0)
    original = list(range(40))
    sets = [[*rng.sample(original, 39), 1000 + i] for i in range(300)]
    sets += [[*original[:28], *range(100, 111), 2000 + i] for i in range(200)]
    sets += [[*original[shift:], *range(200, 200 + shift)] for shift in (4, 8, 12, 20)]
    texts = [" ".join(map(str, shingles)) for shingles in sets]
    schema = "doc_id long, size long, shingles array<long>"
    shingles_df = create_df(
        spark, [(doc_id, 40, shingles) for doc_id, shingles in enumerate(sets)], schema
    )
    candidate_counts = []

    with stored_steps(spark, "test") as store:

        def store_and_count_candidates(df, name):
            stored_df = store(df, name)
            candidate_counts.append(stored_df.count() if name == "candidates" else 0)
            return stored_df

        components = dict(
            SizeAwareJoin(shingles_df, 75, store_and_count_candidates)
            .components()
            .collect()
        )
    assert [components.get(doc_id, doc_id) for doc_id in range(len(sets))] == [
        row[2] for row in brute_force(texts, 1)
    ]
    assert sum(candidate_counts) < 5 * len(sets)


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary([(400, 9000, 50), (4, 1, 30), (40, 25, 20), (80, 10, 40)])
        == 81
    )
    assert choose_size_boundary([(4, 30, 1)]) == choose_size_boundary([]) == 0


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_corpus(spark, "the same few words", "component_id")
    deduplicated = by_id(drop_near_duplicates(docs))
    assert [(row.doc_id, row.component_id) for row in deduplicated] == [
        (1, "component_id"),
        (3, "component_id"),
    ]
    assert keeps_extra_columns(deduplicated)
    assert drop_near_duplicates(docs.limit(0)).collect() == []
