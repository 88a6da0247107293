"""Test co-occurrence, frequent itemsets and connected components against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql.functions import col, lit

from marketloom.operators.components import connected_components
from marketloom.operators.cooccurrence import (
    PairingConfig,
    common_baskets,
    find_spanning_links,
    find_top_partners,
)
from marketloom.operators.itemsets import frequent_itemsets
from tests.support.compare import assert_rows, create_df, physical_plan, collect_rows


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    """Generate many small baskets and a few large ones, some with duplicate items."""
    rng = random.Random(3)
    sizes = [rng.randint(1, 4) for _ in range(120)] + [12, 25, 25, 60]
    return [rng.choices(range(70), k=size) for size in sizes]


@pytest.fixture
def members(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket int, item int")


def count_cooccurrences(baskets) -> Counter:
    return Counter(pair for basket in baskets for pair in permutations(set(basket), 2))


def reference_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


@pytest.mark.parametrize(("min_shared", "pairing_limit"), [(1, 8), (3, 8), (1, 200)])
def test_top_partners_are_independent_of_pairing_limit(
    members, baskets, min_shared, pairing_limit
):
    partners = defaultdict(list)
    for (item, partner), count in count_cooccurrences(baskets).items():
        if count >= min_shared:
            partners[item].append((-count, partner))
    expected = [
        (item, partner, -negated_count, rank)
        for item, candidates in partners.items()
        for rank, (negated_count, partner) in enumerate(sorted(candidates)[:3], start=1)
    ]
    assert_rows(
        find_top_partners(members, 3, min_shared, PairingConfig(pairing_limit)),
        expected,
    )


def test_common_baskets_uses_salted_joins_for_hot_item(spark, as_if_large):
    rng = random.Random(5)
    item_baskets = {
        "popular": set(range(3000)),
        **{f"k{n}": set(rng.sample(range(3000), 90)) for n in range(60)},
    }
    pairs = [(key, "popular") for key in item_baskets] + [
        ("k0", f"k{n}") for n in range(60)
    ]
    members_df = create_df(
        spark,
        [(basket, key) for key in item_baskets for basket in item_baskets[key]],
        "basket int, item string",
    )
    item_keys_df = create_df(
        spark, [(key, key) for key in item_baskets], "item string, twin_key string"
    )
    common_df = common_baskets(
        create_df(spark, pairs, "rarer string, commoner string"),
        members_df,
        item_keys_df,
    )
    assert (
        physical_plan(common_df).count("SortMergeJoin")
        == physical_plan(common_df).count("Generate explode(sequence")
        == 2
    )
    expected = [
        (item_a, item_b, len(item_baskets[item_a] & item_baskets[item_b]))
        for item_a, item_b in pairs
    ]
    assert_rows(common_df.filter("common > 0"), [row for row in expected if row[2]])


@pytest.mark.parametrize(("min_shared", "pairing_limit"), [(2, 8), (3, 8), (3, 200)])
def test_spanning_links_preserve_connected_components(
    members, baskets, min_shared, pairing_limit
):
    all_edges = {
        pair
        for pair, count in count_cooccurrences(baskets).items()
        if count >= min_shared
    }
    spanning_edges = collect_rows(
        find_spanning_links(members, min_shared, PairingConfig(pairing_limit))
    )
    assert set(spanning_edges) <= all_edges
    assert reference_components(spanning_edges) == reference_components(all_edges)


def test_top_partners_avoids_pair_explosion_for_large_basket(spark):
    members_df = spark.range(60_000).select(
        lit(1).alias("basket"), col("id").alias("item")
    )
    partner_counts_df = find_top_partners(members_df, 2).groupBy("partner").count()
    assert_rows(partner_counts_df, [(0, 59_999), (1, 59_999), (2, 2)])


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 960)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    components_df = connected_components(
        create_df(spark, [*edges, (None, 1)], "a int, b int"), "a", "b"
    )
    assert_rows(components_df, reference_components(edges).items())


def test_frequent_itemsets(spark, baskets):
    weighted_baskets = [
        (sorted({item % 9 for item in basket}), 1 + i % 2)
        for i, basket in enumerate(baskets)
    ]
    counts = Counter()
    for items, weight in weighted_baskets:
        counts.update(
            {
                itemset: weight
                for size in (1, 2, 3)
                for itemset in combinations(items, size)
            }
        )
    itemsets_df = frequent_itemsets(
        create_df(spark, weighted_baskets, "items array<int>, weight long"),
        min_baskets=8,
        max_size=3,
    )
    assert_rows(
        itemsets_df,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 8],
    )
