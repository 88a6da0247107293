"""The standard reports on marketplaces small enough to work out by hand, and their options."""

from datetime import date
from decimal import Decimal

import pytest

from marketloom.reports import baskets, delivery, payments, sales, sellers
from marketloom.warehouse.mart import Mart
from tests.support.compare import assert_rows
from tests.support.marketplace import item, order, review, write_tables

PRODUCTS = [
    {"product_id": name, "product_category_name": name}
    for name in ("beds", "lamps", "toys")
]


@pytest.fixture
def mart_of(spark, tmp_path):
    def build_mart(collation=None, order_grain=False, **tables):
        return Mart(
            spark,
            write_tables(tmp_path, raw_products=PRODUCTS, **tables),
            collation,
            order_grain,
        )

    return build_mart


@pytest.mark.parametrize(
    ("order_grain", "exact", "revenue", "rating"),
    [(False, False, 260, 4), (False, True, 260, 4.5), (True, True, 130, 5)],
)
def test_order_is_attributed_to_highest_priced_known_item_once_per_review(
    mart_of, order_grain, exact, revenue, rating
):
    mart = mart_of(
        order_grain=order_grain,
        raw_orders=[order("o1"), order("empty"), order("o3", "Delivered")],
        raw_order_items=[
            item("o1", "10", "beds"),
            item("o1", "20", "lamps"),
            item("o1", "100", "?"),
            item("o3"),
        ],
        raw_order_reviews=[
            review("r1", "o1", 1, "2018-02-01"),
            review("r1", "o1", 4, "2018-02-02"),
            review("r2", "o1", 5, "2018-02-03"),
        ],
    )
    report_df = sales.top_categories(
        mart.orders(category=True, scores=True), exact=exact
    )
    assert_rows(
        report_df, [("lamps", revenue, 1, rating), (None, 0, 1, None)], ordered=True
    )


@pytest.mark.parametrize(("rank_as_text", "worst"), [(False, "BB"), (True, "AA")])
def test_late_rates_sort_numerically_unless_rank_as_text(mart_of, rank_as_text, worst):
    order_counts = {"AA": 11, "BB": 5, "CC": 4}
    mart = mart_of(
        raw_customers=[
            {"customer_id": state, "customer_state": state} for state in order_counts
        ],
        raw_orders=[
            order(
                f"{state}{n}",
                customer=state,
                delivery="2018-01-05 12:00",
                estimate=f"2018-01-{5 + n:02d}",
            )
            for state, count in order_counts.items()
            for n in range(count)
        ],
    )
    orders_df = mart.orders(customer=True, view_rows=True)
    report_df = delivery.delivery_by_state(
        orders_df, top=1, rows_above=4, rank_as_text=rank_as_text
    )
    assert_rows(report_df, [(worst, order_counts[worst], 4, 1 / order_counts[worst])])


@pytest.mark.parametrize(
    ("exact", "days"), [(False, Decimal("21.041666")), (True, 505.5 / 24)]
)
def test_transit_time_is_truncated_to_whole_hours_and_six_decimals(
    mart_of, exact, days
):
    delivery_times = ("2018-01-23 01:01", "2018-01-23 02:00")
    mart = mart_of(
        raw_orders=[
            order(time, handover="2018-01-02 00:59", delivery=time)
            for time in delivery_times
        ]
    )
    report_df = delivery.logistics_breakdown(
        mart.orders(customer=True, view_rows=True), exact=exact
    )
    assert_rows(report_df, [(None, None, None, days)])


def test_freight_ratio_is_mean_of_ratios_rounded_half_up(mart_of):
    items = [
        item("o1", "10", freight="1"),
        item("o2", "1000", freight="187"),
        item("free", "0", freight="9"),
    ]
    mart = mart_of(
        raw_orders=[order("o1"), order("o2"), order("free")], raw_order_items=items
    )
    report_df = sales.freight_ratio(
        mart.orders(category=True, view_rows=True), rows_above=1
    )
    assert_rows(report_df, [(None, Decimal("14.4"))])


def test_month_over_month_growth_is_null_without_previous_month(mart_of):
    prices = {
        "2016-12-31": "5",
        "2017-01-01": "10",
        "2017-02-01": "25",
        "2017-04-01": "75",
    }
    mart = mart_of(
        raw_orders=[order(day, purchase=day) for day in prices],
        raw_order_items=[item(day, price) for day, price in prices.items()],
    )
    orders_df = mart.orders(items=True, view_rows=True)
    growth_df = sales.revenue_growth(orders_df).drop("revenue")
    assert_rows(
        growth_df,
        [("2017-01", None, 1.0), ("2017-02", 2.5, 2.5), ("2017-04", None, 7.5)],
    )
    assert_rows(
        sales.monthly_sales(orders_df, since=date(2017, 2, 1)),
        [("2017-04", 75), ("2017-02", 25)],
        ordered=True,
    )


def test_affinity_counts_pairs_of_units(mart_of):
    items = (
        [item("o1", product="beds")] * 2
        + [item("o1", product="toys")] * 3
        + [item(None, product="lamps")]
    )
    assert_rows(
        baskets.category_affinity(mart_of(raw_order_items=items).categorized_items),
        [("beds", "toys", 6)],
    )


def test_payment_shares_can_sum_to_more_than_one(mart_of):
    payment_rows = [
        {"order_id": "o1", "payment_type": method, "payment_value": Decimal(5)}
        for method in ("card", "gift", "gift")
    ]
    raw = mart_of(raw_orders=[order("o1")], raw_order_payments=payment_rows).raw
    assert_rows(
        payments.method_mix(raw.payments, raw.orders),
        [("gift", 10, 1.0), ("card", 5, 1.0)],
        ordered=True,
    )


def test_one_tier_per_seller_when_fewer_sellers_than_tiers(mart_of):
    items = [
        item("o1", "30", seller="a"),
        item("o1", "10", seller=None),
        item("o1", None, seller="b"),
    ]
    report_df = sellers.revenue_concentration(mart_of(raw_order_items=items).raw.items)
    assert_rows(
        report_df, [(1, 30, 0.75), (2, 10, 0.25), (3, None, None)], ordered=True
    )


def test_seller_listing_and_classification_use_separate_order_thresholds(mart_of):
    profiles = {"star": (52, 5), "risk": (51, 2), "quiet": (50, 1), "tiny": (20, 1)}
    seller_orders = [
        (f"{seller}{n}", seller, score)
        for seller, (count, score) in profiles.items()
        for n in range(count)
    ]
    mart = mart_of(
        raw_sellers=[{"seller_id": seller} for seller in profiles],
        raw_order_items=[
            item(order_id, seller=seller) for order_id, seller, _ in seller_orders
        ],
        raw_order_reviews=[
            review(order_id, order_id, score) for order_id, _, score in seller_orders
        ],
    )
    expected = [
        ("star", 52, 5, "STAR"),
        ("risk", 51, 2, "RISK"),
        ("quiet", 50, 1, "Normal"),
    ]
    assert_rows(
        sellers.performance_matrix(
            mart.raw.sellers, mart.raw.items, mart.review_scores
        ),
        expected,
        ordered=True,
    )


def test_collation_makes_filters_joins_and_grouping_case_insensitive(mart_of):
    mart = mart_of(
        collation="UTF8_LCASE",
        raw_orders=[order("o1"), order("o2", "Delivered")],
        raw_order_items=[item("O1", product="BEDS"), item("o2", product="beds")],
    )
    assert_rows(
        sales.top_categories(mart.orders(category=True, scores=True)),
        [("beds", 20, 2, None)],
    )
    assert sales.status_counts(mart.raw.orders).count() == 1
