"""The star schema as lazy DataFrames over the raw tables, for running reports without building the warehouse."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from marketloom.functions.rules import order_measures
from marketloom.operators.joins import prefilter_by_keys
from marketloom.operators.sizes import (
    materialize_unless_small,
    broadcast_if_source_small,
)
from marketloom.sources.tables import RawTables
from marketloom.warehouse import dimensions, facts, semantic


class Mart:
    """Report inputs, derived on demand from the raw tables in ``data_dir``.

    By default, an order with multiple reviews is counted once per review. With ``order_grain``, only its
    latest review is kept, so every report counts it once. ``collation`` is passed to ``RawTables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        collation: str | None = None,
        order_grain: bool = False,
    ):
        self.raw = RawTables(spark, data_dir, collation)
        self.order_grain = order_grain

    def for_orders(self, condition: Column) -> "Mart":
        """Return a mart filtered to the raw orders that match ``condition``.

        If those orders are small enough to broadcast, unrelated customers, items and reviews are not shuffled.
        """
        raw = self.raw
        orders = materialize_unless_small(raw.orders.filter(condition), "chosen_orders")
        # A review's latest version may reference a different order, so all its versions are needed.
        reviews = prefilter_by_keys(raw.reviews, orders, "order_id")
        if reviews is not raw.reviews:
            reviews = prefilter_by_keys(
                raw.reviews,
                materialize_unless_small(reviews.select("review_id"), "chosen_reviews"),
                "review_id",
            )
        filtered_mart = Mart(raw.spark, raw.folder, raw.collation, self.order_grain)
        filtered_mart.raw = raw.replacing(
            raw_orders=orders,
            raw_customers=prefilter_by_keys(raw.customers, orders, "customer_id"),
            raw_order_items=prefilter_by_keys(raw.items, orders, "order_id"),
            raw_order_reviews=reviews,
        )
        return filtered_mart

    @cached_property
    def products(self) -> DataFrame:
        return broadcast_if_source_small(
            dimensions.dim_products(self.raw.products, self.raw.translations),
            self.raw.products,
        )

    @cached_property
    def categorized_items(self) -> DataFrame:
        return semantic.with_category(self.raw.items, self.products)

    @cached_property
    def review_scores(self) -> DataFrame:
        scores = dimensions.review_scores(self.raw.reviews)
        return (
            facts.fact_reviews(scores, self.raw.orders) if self.order_grain else scores
        )

    @cached_property
    def zip_positions(self) -> DataFrame:
        return materialize_unless_small(
            dimensions.zip_positions(self.raw.geolocation), "zip_positions"
        )

    @property
    def latest_purchase_date(self) -> Column:
        return semantic.latest_purchase_date(self.raw.orders)

    def orders(
        self,
        *,
        customer: bool = False,
        items: bool = False,
        category: bool = False,
        view_rows: bool = False,
        scores: bool = False,
    ) -> DataFrame:
        """Return the order summary: one row per order, with analyst-facing column names and delivery measures.

        Each option adds a join, so reports should enable only those they need:

        - ``customer``: the customer's unique ID and address.
        - ``items``: item totals; ``category``: item totals plus the primary category.
        - ``view_rows``: the order's row count in the order metrics view; ``scores``: that count plus review totals.
        """
        orders = self.raw.orders.withColumns(order_measures())
        if category:
            orders = facts.with_item_totals(
                orders, self.categorized_items, semantic.primary_category()
            )
        elif items:
            orders = facts.with_item_totals(orders, self.raw.items)
        if scores:
            orders = semantic.with_review_totals(orders, self.review_scores)
        elif view_rows:
            orders = semantic.with_view_rows(orders, self.review_scores)
        if customer:
            # Join customers last: most reports can prune order_id by then, which reduces the shuffle size.
            orders = facts.with_customer(
                orders, self.raw.customers, keys_from=self.raw.orders
            )
        return semantic.with_analyst_names(orders)

    def order_metrics(self) -> DataFrame:
        """Build the order metrics view. Customers are joined first so that items and reviews share one shuffle."""
        orders = facts.with_item_totals(
            self.orders(customer=True),
            self.categorized_items,
            semantic.primary_category(),
        )
        return semantic.order_metrics(
            semantic.with_analyst_names(orders), self.review_scores, self.raw.reviews
        )
