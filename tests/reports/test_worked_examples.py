"""Test the additional reports on small datasets with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from marketloom.quality.queries import revenue_reconciliation
from marketloom.reports import queries
from tests.support.compare import assert_rows, collect_rows
from tests.support.marketplace import at, item, order, review, write_tables

CUSTOMERS = [
    {
        "customer_id": customer_id,
        "customer_unique_id": unique_id,
        "customer_state": state,
    }
    for customer_id, unique_id, state in [
        ("ann", "Ann", "AA"),
        ("ann moved", "Ann", "BB"),
        ("bo", "Bo", "AA"),
    ]
]
PRODUCTS = [
    {"product_id": name, "product_category_name": name[:-1]}
    for name in ("bed1", "bed2", "bed3", "lamp1")
]
SELLERS = [
    {"seller_id": "near", "seller_state": "AA"},
    {"seller_id": "far", "seller_state": "ZZ"},
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        data_dir = write_tables(
            tmp_path,
            raw_customers=CUSTOMERS,
            raw_products=PRODUCTS,
            raw_sellers=SELLERS,
            **tables,
        )
        return query(spark, data_dir)

    return run_query


def make_low_rated_seller_rows(seller_id: str) -> tuple[list[dict], list[dict]]:
    """Build items (total price 51) and one-star reviews for just enough orders to classify the seller as RISK."""
    return [item(f"x{n}", "1", seller=seller_id) for n in range(51)], [
        review(f"x{n}", f"x{n}", 1) for n in range(51)
    ]


def test_order_is_open_until_delivery_date_and_overdue_after_estimate(run):
    orders = [
        order(
            "slow", customer="ann", delivery="2018-01-03 09:00", estimate="2018-01-01"
        ),
        order("under way", "shipped", "bo", "2018-01-02"),
        order("same day", customer="bo", delivery="2018-01-01 18:00"),
        order("canceled", "canceled", "bo", "2018-01-04"),
    ]
    counts_by_day = {1: (1, 0), 2: (2, 1), 3: (1, 0), 4: (1, 0)}
    expected = [
        (date(2018, 1, day), "AA", *counts) for day, counts in counts_by_day.items()
    ]
    assert_rows(run(queries.open_order_backlog, raw_orders=orders), expected)


def test_returning_to_previous_address_creates_new_version(run):
    customer_ids = ["ann", "ann", "ann moved", "ann"]
    orders = [
        order(f"o{month}", customer=customer_id, purchase=f"2018-0{month}-01")
        for month, customer_id in enumerate(customer_ids, 1)
    ]
    history_df = run(queries.customer_address_history, raw_orders=orders)
    january = at("2018-01-01")
    march = at("2018-03-01")
    april = at("2018-04-01")
    expected = [
        (1, "AA", january, march, 2),
        (2, "BB", march, april, 1),
        (3, "AA", april, None, 1),
    ]
    assert_rows(
        history_df.select(
            "version", "customer_state", "valid_from", "valid_to", "orders"
        ),
        expected,
    )


def test_cohort_counts_unique_customers_by_calendar_month(run):
    purchases = [
        ("ann", "2018-01-31"),
        ("ann moved", "2018-02-01"),
        ("ann", "2018-02-20"),
        ("bo", "2018-01-01"),
    ]
    orders = [
        order(time, customer=customer_id, purchase=time)
        for customer_id, time in purchases
    ]
    expected = [("2018-01", 0, 2, 2, 1.0), ("2018-01", 1, 1, 2, 0.5)]
    assert_rows(run(queries.cohort_retention, raw_orders=orders), expected)


def test_sales_peak_exceeds_twice_trailing_four_week_mean(run):
    sales = {"2018-01-01": "280", "2018-01-29": "20", "2018-01-30": "2"}
    orders = [order(day, purchase=day) for day in sales]
    items = [item(*sale) for sale in sales.items()]
    daily_rows = sorted(
        collect_rows(
            run(queries.daily_sales_peaks, raw_orders=orders, raw_order_items=items)
        )
    )
    assert len(daily_rows) == 30
    expected_last_three = [
        (0, 0, None, False),
        (1, 20, 10.0, False),
        (1, 2, 20 / 28, True),
    ]
    assert_rows([row[1:] for row in daily_rows[-3:]], expected_last_three, ordered=True)


def test_order_is_counted_once_per_delivery_lane(run):
    orders = [
        order("late", customer="ann", delivery="2018-01-11", estimate="2018-01-05"),
        order("quick", customer="bo", delivery="2018-01-04"),
    ]
    order_lines = [
        ("late", "far", "7"),
        ("late", "far", "7"),
        ("late", "near", "1"),
        ("quick", "far", "6"),
    ]
    items = [
        item(order_id, seller=seller, freight=freight)
        for order_id, seller, freight in order_lines
    ]
    lanes_df = run(queries.delivery_lanes, raw_orders=orders, raw_order_items=items)
    assert_rows(
        lanes_df, [("AA", "AA", 1, 1, 10.0, 1.0), ("ZZ", "AA", 2, 20, 6.5, 0.5)]
    )


def test_shipment_deadline_is_latest_item_shipping_limit(run):
    orders = [
        order("missed", handover="2018-01-03 01:30"),
        order("just", handover="2018-01-03"),
        order("waiting"),
    ]
    limits = [
        ("missed", "2018-01-02"),
        ("missed", "2018-01-03"),
        ("just", "2018-01-03"),
        ("waiting", "2018-01-01"),
    ]
    items = [
        item(order_id, seller="far") | {"shipping_limit_date": at(limit)}
        for order_id, limit in limits
    ]
    delays_df = run(
        queries.seller_dispatch_delays, raw_orders=orders, raw_order_items=items
    )
    assert_rows(delays_df, [("far", 2, 1, 0.5, 1.5)])


def test_support_confidence_and_lift_count_baskets_not_items(run):
    baskets = {
        "a": "bed1 bed2 lamp1",
        "b": "bed1",
        "c": "bed3",
        "d": "lamp1 unknown",
        "empty": "unknown",
    }
    items = [
        item(order_id, product=product)
        for order_id, products in baskets.items()
        for product in products.split()
    ]
    expected = [
        ("bed", "lamp", 1, 0.25, 1 / 3, 2 / 3),
        ("lamp", "bed", 1, 0.25, 0.5, 2 / 3),
    ]
    assert_rows(
        run(queries.category_association_rules, raw_order_items=items), expected
    )


def test_revenue_reconciles_from_raw_items_to_view(run):
    reconciliation_df = run(
        revenue_reconciliation,
        raw_orders=[order("twice reviewed"), order("canceled", "canceled")],
        raw_order_items=[
            item("twice reviewed", "100"),
            item("canceled", "20"),
            item("unknown", "3"),
        ],
        raw_order_reviews=[
            review("r1", "twice reviewed", 5),
            review("r2", "twice reviewed", 4),
        ],
    )
    assert_rows(
        reconciliation_df.select("revenue", "change"),
        [(123, None), (120, -3), (100, -20), (200, 100)],
        ordered=True,
    )


def test_seller_segment_revenue_reports_risk_share(run):
    items, reviews = make_low_rated_seller_rows("far")
    items.append(item("o", "153", seller="near"))
    segments_df = run(
        queries.seller_segment_revenue, raw_order_items=items, raw_order_reviews=reviews
    )
    assert_rows(
        segments_df, [("Normal", 1, 153, 0.75), ("RISK", 1, 51, 0.25)], ordered=True
    )


def test_churn_groups_buyers_by_first_order_only(run):
    items, reviews = make_low_rated_seller_rows("far")
    churn_df = run(
        queries.churn_by_first_experience,
        raw_orders=[
            order("first", customer="ann"),
            order("second", "canceled", "ann moved", "2018-05-01"),
            order("only", customer="bo", delivery="2018-01-09", estimate="2018-01-05"),
        ],
        raw_order_items=[
            *items,
            item("first"),
            item("second", "30", seller="far"),
            item("only", "5", seller="far"),
        ],
        raw_order_reviews=[
            *reviews,
            review("r1", "only", 5, "2018-01-10"),
            review("r2", "only", 1, "2018-01-11"),
        ],
    )
    expected = [
        ("late", "Detractor", True, 1, 1.0, 5, 0, 5.0),
        ("not_late", None, False, 1, 0.0, 10, 30, 40.0),
    ]
    assert_rows(churn_df, expected)


def test_product_revenue_ties_share_rank_and_ratings_count_once_per_order(run):
    sales = [
        ("a", "10", "bed1"),
        ("a", "10", "bed1"),
        ("b", "10", "bed1"),
        ("a", "30", "bed2"),
        ("lost", "99", "bed3"),
    ]
    report_df = run(
        queries.product_performance,
        raw_orders=[
            order("a"),
            order("b", purchase="2018-02-01"),
            order("lost", "shipped"),
        ],
        raw_order_items=[item(*sale, freight="3") for sale in sales],
        raw_order_reviews=[review("r1", "a", 5), review("r2", "b", 2)],
    )
    expected = [
        ("bed1", "bed", 3, 2, Decimal(30), 0.3, date(2018, 2, 1), 3.5, 1),
        ("bed2", "bed", 1, 1, Decimal(30), 0.1, date(2018, 1, 1), 5.0, 1),
        ("bed3", "bed", 0, 0, Decimal(0), None, None, None, 3),
        ("lamp1", "lamp", 0, 0, Decimal(0), None, None, None, 1),
    ]
    assert_rows(report_df, expected)
