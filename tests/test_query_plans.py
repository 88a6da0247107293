"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from marketloom.reports import queries
from marketloom.session import session_settings
from marketloom.sources.tables import RawTables
from marketloom.warehouse import dimensions, facts
from marketloom.warehouse.mart import Mart
from tests.support.compare import LARGE_DATA_SETTINGS, physical_plan


@pytest.fixture
def without_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def find_table_scans(table: str, df) -> list[str]:
    return [
        node
        for node in physical_plan(df, "formatted").split("\n\n")
        if f"/{table}.parquet" in node
    ]


def shuffle_keys(df) -> list[str]:
    """Return the first partitioning key of each hash shuffle, sorted alphabetically."""
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(df)))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    trend_df = queries.monthly_sales_trend(spark, sample_dir)
    (orders_scan,) = find_table_scans("raw_orders", trend_df)
    (items_scan,) = find_table_scans("raw_order_items", trend_df)
    (reviews_scan,) = find_table_scans("raw_order_reviews", trend_df)
    assert "EqualTo(order_status,delivered)" in orders_scan
    assert "GreaterThanOrEqual(order_purchase_timestamp" in orders_scan
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2)>" in items_scan
    assert "review_comment" not in reviews_scan


@pytest.mark.parametrize(
    ("condition", "pushed"),
    [
        ("order_status = 'delivered'", "EqualTo(order_status,delivered)"),
        (
            "purchase_ts >= TIMESTAMP_NTZ '2018-01-01'",
            "GreaterThanOrEqual(order_purchase_timestamp",
        ),
        ("order_id = 'o5'", "EqualTo(order_id,o5)"),
    ],
)
def test_predicates_are_pushed_down_through_salted_joins(
    spark, awkward_dir, condition, pushed
):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        filtered_df = Mart(spark, awkward_dir).order_metrics().filter(condition)
        assert re.search(
            r"hashpartitioning\(customer_id#\d+, _salt", physical_plan(filtered_df)
        )
        (orders_scan,) = find_table_scans("raw_orders", filtered_df)
    assert pushed in orders_scan


def test_dim_geolocation_scans_source_once(spark, sample_dir):
    assert (
        len(
            find_table_scans(
                "raw_geolocation",
                dimensions.dim_geolocation(RawTables(spark, sample_dir).geolocation),
            )
        )
        == 1
    )


def test_order_metrics_shuffles_orders_items_and_reviews_by_order_id_once_each(
    spark, without_broadcast, sample_dir
):
    metrics_df = Mart(spark, sample_dir).order_metrics()
    assert shuffle_keys(metrics_df).count("order_id") == 3
    assert len(find_table_scans("raw_order_items", metrics_df)) == 1
    assert "Broadcast" not in physical_plan(metrics_df)


def test_late_rate_avoids_shuffle_when_few_orders_have_multiple_reviews(
    spark, large_sample_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert shuffle_keys(queries.global_late_rate(spark, large_sample_dir)) == []


def test_top_n_query_avoids_global_sort(spark, without_broadcast, sample_dir):
    plan = physical_plan(queries.seller_matrix(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_large_batch_joins_aggregated_items_without_semi_join(
    spark, without_broadcast, sample_dir
):
    raw = RawTables(spark, sample_dir)
    assert "LeftSemi" not in physical_plan(
        facts.build_order_facts_for_batch(raw.orders, raw.customers, raw.items)
    )
