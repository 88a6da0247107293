"""Tests that buyer and product skew neither causes quadratic work nor changes scores. All buyers are synthetic."""

import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

from marketloom.models.recommendations import recommend
from tests.support.compare import create_df, collect_rows
from tests.support.work import measure_shuffled_rows

PURCHASES = (
    "customer_unique_id string, order_id string, product_id string, category string"
)


def as_score(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("1e-18"), ROUND_HALF_UP)


def reference_recommendations(
    rows: list[tuple], top: int, loyalty: float
) -> list[tuple]:
    """Compute recommendations by brute force, pairing all of each buyer's products without pruning neighbor lists."""
    histories = defaultdict(dict)
    best_sellers_by_category = defaultdict(list)
    neighbors = defaultdict(dict)
    for buyer, order_id, product, _ in rows:
        histories[buyer][product] = order_id or product
    product_sales = Counter(row[2] for row in rows)
    categories = dict(row[2:] for row in rows)
    category_sales = Counter(row[3] for row in rows)
    best_sellers = sorted(
        product_sales, key=lambda product: (-product_sales[product], product)
    )
    for product in best_sellers:
        best_sellers_by_category[categories[product]].append(product)
    pairs = Counter(
        (a, b)
        for owned in histories.values()
        for a, b in permutations(owned, 2)
        if owned[a] != owned[b]
    )
    for (product, neighbor), shared_buyers in pairs.items():
        if shared_buyers > 1:
            neighbors[product][neighbor] = as_score(
                (shared_buyers - 1) / (product_sales[product] + 200)
            )

    recs = []
    for buyer, owned in histories.items():
        candidates = dict.fromkeys(best_sellers[: len(owned) + top], (0, "best_seller"))
        for category, owned_count in Counter(
            categories[product] for product in owned if loyalty
        ).items():
            for product in best_sellers_by_category[category][: owned_count + top]:
                share = (
                    product_sales[product]
                    / category_sales[category]
                    * (owned_count / len(owned))
                )
                candidates[product] = (share, "best_seller_in_own_category")
        prior, similarity = Counter(), Counter()
        for product, (share, _) in candidates.items():
            prior[product] = as_score(
                (1 - loyalty) * (product_sales[product] / len(rows)) + loyalty * share
            )
        for product in owned:
            similarity.update(neighbors[product])
        ranked = sorted(
            (-score, product)
            for product, score in (prior + similarity).items()
            if product not in owned
        )
        for position, (negated_score, product) in enumerate(ranked[:top], 1):
            reason = (
                "bought_by_similar_buyers"
                if similarity[product] > prior[product]
                else candidates[product][1]
            )
            recs.append((buyer, position, product, float(-negated_score), reason))
    return sorted(recs)


def test_high_volume_buyer_avoids_quadratic_self_join(spark, tmp_path):
    """Each of the wholesaler's products has another repeat buyer, so none can be pruned before pairing."""
    rows = [("wholesaler", f"o{n // 3}", f"p{n}", "c") for n in range(1000)]
    rows += [(f"u{n // 2}", None, f"p{n}", "c") for n in range(1000)]
    rows += [(f"new{n}", None, f"p{n}", "c") for n in range(1000)]
    recs, shuffled_rows = measure_shuffled_rows(
        spark,
        tmp_path,
        lambda: collect_rows(recommend(create_df(spark, rows, PURCHASES))),
    )
    assert sorted(recs) == reference_recommendations(rows, 5, 0.0)
    assert shuffled_rows < 50 * len(rows)


def test_popular_product_neighbors_do_not_fan_out_to_every_buyer(spark, tmp_path):
    rows = [
        (f"u{n}", None, product, "c")
        for n in range(1600)
        for product in ("milk", "bread", f"p{n // 2}")
    ]
    recs, shuffled_rows = measure_shuffled_rows(
        spark,
        tmp_path,
        lambda: collect_rows(recommend(create_df(spark, rows, PURCHASES))),
    )
    assert sorted(recs) == reference_recommendations(rows, 5, 0.0)
    assert shuffled_rows < 50 * len(rows)


def test_recommendations_match_reference_on_skewed_purchases(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("marketloom.models.recommendations._SLICE_SIZE", 4)
    rng = random.Random(0)
    weights = [1 / (rank + 1) for rank in range(600)]
    histories = [
        set(rng.choices(range(600), weights, k=rng.choice([1, 2, 3, 4, 12])))
        for _ in range(600)
    ]
    histories += [set(rng.sample(range(600), size)) for size in (400, 60, 60)]
    histories += [set(range(700, 712))] * 4
    rows = [
        (
            f"u{buyer}",
            rng.choice([None, "first", "second", "third"]),
            f"p{product}",
            f"c{product % 7}",
        )
        for buyer, history in enumerate(histories)
        for product in sorted(history)
    ]
    recs = collect_rows(
        recommend(create_df(spark, rows, PURCHASES), top=8, loyalty=0.25)
    )
    assert sorted(recs) == reference_recommendations(rows, 8, 0.25)
