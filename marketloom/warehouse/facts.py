"""Fact tables of the star schema.

Items, payments and reviews are aggregated per order before they are joined to orders. This avoids join
fan-out, and partial aggregation reduces a skewed order to one row per input task before any shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from marketloom.functions.numeric import MONEY, money_sum, coalesce_zero
from marketloom.functions.rules import nps_bucket, order_measures
from marketloom.functions.temporal import descending_time_key
from marketloom.operators.joins import lookup_join, prefilter_by_keys
from marketloom.operators.selection import sort_key
from marketloom.sources.schemas import ORDER_COLUMNS


def with_totals(
    orders: DataFrame,
    details: DataFrame,
    totals: Mapping[str, Column],
    *extra_aggs: Column
) -> DataFrame:
    """Add per-order aggregates of ``details``. Unmatched orders get 0 for ``totals`` and null for ``extra_aggs``."""
    order_totals = details.groupBy("order_id").agg(
        *(total.alias(name) for name, total in totals.items()), *extra_aggs
    )
    return orders.join(order_totals, "order_id", "left").withColumns(
        {name: coalesce_zero(name) for name in totals}
    )


def with_item_totals(
    orders: DataFrame, items: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add ``total_order_value``, ``total_freight``, ``items_count`` and any extra item aggregates."""
    totals = {
        "total_order_value": money_sum("price"),
        "total_freight": money_sum("freight_value"),
        "items_count": count("*"),
    }
    return with_totals(orders, items, totals, *extra_aggs)


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``total_paid`` and ``payment_count``."""
    return with_totals(
        orders,
        payments,
        {"total_paid": money_sum("payment_value"), "payment_count": count("*")},
    )


def with_customer(
    orders: DataFrame, customers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the customer's unique ID, city, state and ``customer_zip`` to each order, or nulls if unmatched."""
    customer_lookup = customers.withColumnRenamed(
        "customer_zip_code_prefix", "customer_zip"
    )
    return lookup_join(
        orders,
        customer_lookup,
        "customer_id",
        salt_by="order_purchase_timestamp",
        keys_from=keys_from,
    )


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per order, with item totals, delivery measures, status flags and customer location.

    Any columns of ``orders`` other than the eight raw ones are passed through at the end.
    """
    measures = order_measures()
    passthrough_columns = [
        column for column in orders.columns if column not in ORDER_COLUMNS
    ]
    return (
        with_item_totals(with_customer(orders, customers), items)
        .withColumns(measures)
        .select(
            *ORDER_COLUMNS,
            "total_order_value",
            "total_freight",
            "items_count",
            *measures,
            "customer_city",
            "customer_state",
            "customer_zip",
            *passthrough_columns,
        )
    )


def build_order_facts_for_batch(
    batch: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Build ``fact_orders`` for a batch of orders. A small batch shuffles only its own customers and items."""
    return fact_orders(
        batch,
        prefilter_by_keys(customers, batch, "customer_id"),
        prefilter_by_keys(items, batch, "order_id"),
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Return one row per unit sold, including items with no matching order, product or seller."""
    return items.drop("shipping_limit_date")


def fact_order_financials(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order with its cost, amount paid and ``variance`` (positive if overpaid)."""
    totals = with_payment_totals(
        with_item_totals(orders.select("order_id"), items), payments
    )
    variance = col("total_paid") - col("total_order_value") - col("total_freight")
    return totals.select(
        "order_id",
        col("total_order_value").alias("gmv"),
        "total_freight",
        "total_paid",
        "payment_count",
        variance.cast(MONEY).alias("variance"),
    )


def fact_reviews(scores: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest review for each reviewed order. ``scores`` is the output of ``review_scores``."""
    latest_review = min_by(
        struct("review_id", "review_score", "reviewed_at"),
        sort_key(descending_time_key(col("reviewed_at")), "review_id"),
    )
    return (
        scores.groupBy("order_id")
        .agg(latest_review.alias("latest"), count("*").alias("review_count"))
        .join(orders.select("order_id"), "order_id")
        .select(
            "order_id",
            "latest.*",
            "review_count",
            nps_bucket("latest.review_score").alias("nps_bucket"),
        )
    )
