"""Tests for model scoring coverage, performance on held-out data and target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketloom.models import queries
from marketloom.models.forecast import extrapolate
from marketloom.models.recommendations import (
    category_loyalty,
    recommend,
    recommend_from_orders,
)
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.warehouse.mart import Mart
from tests.support.compare import create_df, sql_rows
from tests.support.marketplace import order, read_rows, write_tables

NEW_ORDERS = "FROM order_details WHERE purchase_ts >= '2018-06-01'"
NEW_BUYERS = """FROM (
    SELECT customer_unique_id, list(purchase_date ORDER BY purchase_ts) AS days FROM purchases GROUP BY 1
) WHERE days[1] >= '2018-04-01'"""

# Model name -> (SQL for the keys it must score, upper bound on its predictions).
SCORED = {
    "late_delivery_model": (f"SELECT order_id {NEW_ORDERS}", 1),
    "delivery_time_model": (f"SELECT order_id {NEW_ORDERS}", 1000),
    "detractor_risk_model": (f"SELECT order_id {NEW_ORDERS}", 1),
    "repeat_purchase_model": (f"SELECT customer_unique_id {NEW_BUYERS}", 1),
}

# Classifier name -> (SQL for its held-out labels, minimum ROC AUC).
OUTCOMES = {
    "late_delivery_model": (
        f"SELECT order_id, is_late {NEW_ORDERS} AND is_delivered AND gap_days IS NOT NULL",
        0.65,
    ),
    "detractor_risk_model": (
        "SELECT order_id, review_score <= 2 FROM metric_rows WHERE purchase_ts >= '2018-06-01' AND review_score >= 0",
        0.65,
    ),
    "repeat_purchase_model": (
        f"SELECT customer_unique_id, (days[2] - days[1] <= 90) IS TRUE {NEW_BUYERS} AND days[1] < '2018-07-01'",
        0.60,
    ),
}


def predictions(spark, model_name: str, data_dir: str) -> dict:
    rows = getattr(queries, model_name)(spark, data_dir).collect()
    predictions_by_key = {
        row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows
    }
    assert len(predictions_by_key) == len(rows)
    return predictions_by_key


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    positive_ranks = pd.Series(scores).rank()[np.array(labels, dtype=bool)]
    num_positives = len(positive_ranks)
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SCORED)
def test_every_new_row_gets_a_prediction_in_range(
    spark, as_if_large, request, name, folder
):
    data_dir, (keys_sql, upper_bound) = request.getfixturevalue(folder), SCORED[name]
    predicted = predictions(spark, name, data_dir)
    assert predicted.keys() == {key for (key,) in sql_rows(keys_sql, data_dir)}
    assert all(0 <= value <= upper_bound for value in predicted.values())


def test_constant_training_label_yields_constant_prediction(spark, tmp_path):
    orders = [
        order("old", delivery="2018-01-09", estimate="2018-01-05"),
        order("new", None, purchase="2018-06-01"),
    ]
    data_dir = write_tables(tmp_path, raw_orders=orders)
    assert predictions(spark, "late_delivery_model", data_dir) == {"new": 1.0}
    assert predictions(spark, "delivery_time_model", data_dir) == {
        "new": pytest.approx(8)
    }


def test_uninformative_features_yield_baseline_prediction(spark, tmp_path):
    training_orders = [
        order(day, delivery=day, estimate="2018-01-05")
        for day in ("2018-01-04", "2018-01-09")
    ]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[*training_orders, order("new", None, purchase="2018-06-01")],
    )
    assert predictions(spark, "late_delivery_model", data_dir) == {
        "new": pytest.approx(0.5)
    }
    assert predictions(spark, "delivery_time_model", data_dir) == {
        "new": pytest.approx(5)
    }


@pytest.mark.parametrize("name", OUTCOMES)
def test_classifiers_meet_min_auc_on_held_out_data(spark, large_sample_dir, name):
    labels_sql, min_auc = OUTCOMES[name]
    predicted = predictions(spark, name, large_sample_dir)
    keys, labels = zip(*sql_rows(labels_sql, large_sample_dir), strict=True)
    assert area_under_roc([predicted[key] for key in keys], labels) >= min_auc


def test_delivery_time_model_beats_median_baseline(spark, large_sample_dir):
    labeled_sql = "FROM delivered_orders WHERE lead_days IS NOT NULL"
    history = sql_rows(
        f"SELECT lead_days {labeled_sql} AND delivered_ts < '2018-06-01'",
        large_sample_dir,
    )
    median_days = median(days for (days,) in history)
    held_out = sql_rows(
        f"SELECT order_id, lead_days {labeled_sql} AND purchase_ts >= '2018-06-01'",
        large_sample_dir,
    )
    predicted = predictions(spark, "delivery_time_model", large_sample_dir)
    mae = mean(abs(predicted[order_id] - days) for order_id, days in held_out)
    assert mae <= 0.95 * mean(abs(median_days - days) for _, days in held_out)


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    counts_sql = (
        "SELECT customer_state, purchase_date, count(*) FROM order_details GROUP BY ALL"
    )
    actual = {row[:2]: row[2] for row in sql_rows(counts_sql, large_sample_dir)}
    forecast = predictions(spark, "order_volume_forecast", large_sample_dir)
    first_day = date(2018, 9, 1)
    states = {state for state, day in actual if state and day and day < first_day}
    assert forecast.keys() == {
        (state, first_day + timedelta(offset))
        for state in states
        for offset in range(28)
    }

    week = timedelta(weeks=1)
    naive = {
        (state, day): actual.get(
            (state, first_day - week + (day - first_day) % week), 0
        )
        for state, day in forecast
    }
    error, naive_error = (
        sum(abs(preds[key] - actual.get(key, 0)) for key in forecast)
        for preds in (forecast, naive)
    )
    assert error < naive_error


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_forecast_is_finite_on_sparse_history(spark, request, folder):
    forecast = predictions(
        spark, "order_volume_forecast", request.getfixturevalue(folder)
    )
    assert all(0 <= value < math.inf for value in forecast.values())


def test_extrapolation_follows_trend_and_seasonality_despite_outlier():
    days = np.arange(30 * 7)
    ground_truth = (1000 + 2 * days) * np.array([0.8, 0.7, 1.2, 1.1, 1.1, 1.1, 1.0])[
        days % 7
    ]
    history = ground_truth[:-28].copy()
    history[-10] *= 6
    assert extrapolate(history.reshape(-1, 7), 28) == pytest.approx(
        ground_truth[-28:], rel=0.03
    )


def test_extrapolation_uses_oldest_history():
    history = np.vstack([np.full((8, 7), 100.0), np.zeros((27, 7))])
    assert all(0 < orders < 100 for orders in extrapolate(history, 28))


def with_other_outcomes(tables: dict) -> None:
    for row in tables["raw_orders"]:
        if (row["order_purchase_timestamp"] or datetime.min) >= datetime(2018, 6, 1):
            timestamp_cols = (
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
            )
            row.update(
                dict.fromkeys(timestamp_cols, datetime(2018, 5, 1)),
                order_status="delivered",
            )


def with_other_reviews(tables: dict) -> None:
    purchase_ts_by_order = {
        row["order_id"]: row["order_purchase_timestamp"] for row in tables["raw_orders"]
    }
    for row in tables["raw_order_reviews"]:
        if (purchase_ts_by_order.get(row["order_id"]) or datetime.min) >= datetime(
            2018, 6, 1
        ):
            row.update(review_score=1, review_comment_message="made up")


def with_later_orders(tables: dict) -> None:
    dated_rows = [
        row for row in tables["raw_orders"] if row["order_purchase_timestamp"]
    ]
    tables["raw_orders"] += [
        order(f"x{row['order_id']}", None, row["customer_id"], "2018-12-24")
        for row in dated_rows
    ]


@pytest.mark.parametrize(
    ("name", "change"),
    [
        ("late_delivery_model", with_other_outcomes),
        ("delivery_time_model", with_other_outcomes),
        ("detractor_risk_model", with_other_reviews),
        ("repeat_purchase_model", with_later_orders),
        ("order_volume_forecast", with_later_orders),
    ],
)
def test_models_have_no_target_leakage(spark, sample_dir, tmp_path, name, change):
    tables = {table: read_rows(sample_dir, table) for table in INPUT_SCHEMAS}
    change(tables)
    predicted_after_change = predictions(spark, name, write_tables(tmp_path, **tables))
    assert predicted_after_change == pytest.approx(
        predictions(spark, name, sample_dir), abs=1e-9
    )


def test_recommendations_rank_held_out_purchase_first(spark):
    """Each buyer owns three of the four products in one of 30 clusters, so the held-out fourth should rank first."""
    held_out = {f"u{buyer}": f"p{buyer % 30}-{buyer // 30 % 4}" for buyer in range(600)}
    rows = [
        (f"u{buyer}", f"p{buyer % 30}-{product}")
        for buyer in range(600)
        for product in range(4)
    ]
    purchases = create_df(
        spark,
        set(rows) - set(held_out.items()),
        "customer_unique_id string, product_id string",
    )
    top_recs = recommend(purchases).where(col("position") == 1).collect()
    assert {row.customer_unique_id: row.product_id for row in top_recs} == held_out
    assert {row.reason for row in top_recs} == {"bought_by_similar_buyers"}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recommendations_cover_every_buyer_and_exclude_purchased_products(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    purchases_sql = "SELECT customer_unique_id, product_id FROM order_details JOIN known_items USING (order_id)"
    owned = {
        (buyer, product)
        for buyer, product in sql_rows(purchases_sql, data_dir)
        if buyer
    }
    recs = queries.personal_product_recommendations(spark, data_dir).collect()
    recommended = {(row.customer_unique_id, row.product_id) for row in recs}
    assert len(recommended) == len(recs)
    assert not recommended & owned
    num_products = len(read_rows(data_dir, "raw_products"))
    owned_counts = Counter(buyer for buyer, _ in owned)
    buyers = {
        buyer
        for (buyer,) in sql_rows(
            "SELECT customer_unique_id FROM order_details", data_dir
        )
        if buyer
    }
    expected = {
        (buyer, index + 1)
        for buyer in buyers
        for index in range(min(5, num_products - owned_counts[buyer]))
    }
    assert {(row.customer_unique_id, row.position) for row in recs} == expected


def test_high_loyalty_ranks_own_category_first_even_when_mostly_purchased(spark):
    rows = [
        (f"u{n}", f"o{n}-{k}", f"p{n % 2}-{(n // 2 + k) % 30}", f"c{n % 2}")
        for n in range(60)
        for k in range(2)
    ]
    rows += [("collector", "o", f"p0-{n}", "c0") for n in range(27)]
    purchases = create_df(
        spark,
        rows,
        "customer_unique_id string, order_id string, product_id string, category string",
    )
    assert category_loyalty(purchases) == 1
    recs = (
        recommend(purchases, loyalty=0.9)
        .where("customer_unique_id = 'collector'")
        .orderBy("position")
        .collect()
    )
    assert [row.product_id for row in recs] == [
        "p0-27",
        "p0-28",
        "p0-29",
        "p1-0",
        "p1-1",
    ]


def test_all_products_are_paired_across_orders_but_not_within_an_order(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        "marketloom.models.recommendations._SLICE_SIZE", 3, raising=False
    )
    basket = [f"p{n}" for n in range(8)]
    histories = {"u1": [basket, ["later"]], "u2": [basket, ["later"]], "new-x": [["x"]]}
    histories |= {"u3": [["x", "y"], ["y"]], "u4": [["x", "y"], ["y"]]}
    histories |= {f"new-{product}": [[product]] for product in basket}
    orders = {
        (f"{buyer}/{i}", buyer): skus
        for buyer, history in histories.items()
        for i, skus in enumerate(history)
    }
    items = [
        (order_id, product)
        for (order_id, _), skus in orders.items()
        for product in skus
    ]
    recs = recommend_from_orders(
        create_df(spark, orders, "order_id string, customer_unique_id string"),
        create_df(spark, items, "order_id string, product_id string"),
        create_df(
            spark,
            {(product, None) for _, product in items},
            "product_id string, product_category_name string",
        ),
        top=11,
    ).collect()

    sales = Counter(
        product for history in histories.values() for product in set().union(*history)
    )
    similarity = {
        (row[0], row.product_id): row.score - sales[row.product_id] / sales.total()
        for row in recs
    }
    expected = dict.fromkeys(
        [("new-x", "y"), *((f"new-{product}", "later") for product in basket)], 1 / 203
    )
    assert {
        pair: value for pair, value in similarity.items() if abs(value) > 1e-9
    } == pytest.approx(expected)


def test_category_loyalty_counts_every_product_in_an_order(spark):
    items = [(0, "a", 0), (0, "b", 1), (1, "c", 1), (1, "d", 2)]
    rows = [
        (f"u{n}", f"o{n}-{k}", f"{sku}{n}", f"c{(n + offset) % 10}")
        for n in range(10)
        for k, sku, offset in items
    ]
    purchases = create_df(
        spark,
        rows,
        "customer_unique_id string, order_id string, product_id string, category string",
    )
    assert category_loyalty(purchases) == round((1 / 4 - 1 / 10) / (1 - 1 / 10), 6)


def test_recommends_weak_neighbor_when_strong_neighbors_are_owned_or_scores_accumulate(
    spark,
):
    """Three products each have 20 strong neighbors (three shared buyers) and one common weak neighbor (two)."""
    pairs = [
        (f"p{n}", f"strong{n}-{k}", buyer)
        for n in range(3)
        for k in range(20)
        for buyer in range(3)
    ]
    pairs += [(f"p{n}", "weak", buyer) for n in range(3) for buyer in range(2)]
    rows = [(f"u{n}", product) for n, pair in enumerate(pairs) for product in pair[:2]]
    rows += [("collector", "p0"), *(("collector", f"strong0-{k}") for k in range(20))]
    rows += [("broad", f"p{n}") for n in range(3)]
    rows += [(f"once{n}", f"other{n % 500}") for n in range(20_000)]
    purchases = create_df(spark, rows, "customer_unique_id string, product_id string")
    recs = recommend(purchases).where(
        "product_id = 'weak' AND customer_unique_id IN ('collector', 'broad')"
    )
    scores = {row.customer_unique_id: row.score for row in recs.collect()}
    assert scores == pytest.approx({"collector": 1 / 264, "broad": 1 / 264 + 2 / 263})


def test_recommendation_hit_rate_is_at_least_best_seller_baseline(
    spark, large_sample_dir
):
    mart = Mart(spark, large_sample_dir)
    training_orders = mart.orders(customer=True).where(
        col("purchase_date") < date(2018, 6, 1)
    )
    train = defaultdict(set)
    test = defaultdict(set)
    model_recs = defaultdict(set)
    for row in recommend_from_orders(
        training_orders, mart.raw.items, mart.raw.products
    ).collect():
        model_recs[row.customer_unique_id].add(row.product_id)
    sql = "SELECT customer_unique_id, product_id, purchase_date FROM purchases JOIN known_items USING (order_id)"
    for buyer, product, day in sql_rows(sql, large_sample_dir):
        (train if day < date(2018, 6, 1) else test)[buyer].add(product)

    sales = Counter(product for products in train.values() for product in products)
    best_sellers = sorted(sales, key=lambda product: (-sales[product], product))
    buyers = train.keys() & test.keys()
    baseline = {
        buyer: [product for product in best_sellers if product not in train[buyer]][:5]
        for buyer in buyers
    }
    hits, baseline_hits = (
        sum(not test[b].isdisjoint(recs[b]) for b in buyers)
        for recs in (model_recs, baseline)
    )
    assert hits >= baseline_hits > 0
