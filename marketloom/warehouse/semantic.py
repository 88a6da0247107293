"""The semantic layer: analyst-facing order views and metrics.

The order metrics view has one row per order and review, so an order with two reviews appears
twice. Reports are defined on that view, but read the *order summary* instead: one row per order,
with ``view_rows`` holding its row count in the view. Weighting by that column reproduces the view's
results without join fan-out, and distinct orders can be counted without a second shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, min_by, to_date, when

from marketloom.functions.rules import nps_bucket
from marketloom.operators.joins import lookup_join
from marketloom.operators.selection import sort_key
from marketloom.operators.sizes import materialize_unless_small
from marketloom.warehouse.facts import with_totals

ORDER_METRICS_VIEW = "vw_order_metrics"
SELLER_SCORECARD_VIEW = "vw_seller_scorecard"
CUSTOMER_360_VIEW = "vw_customer_360"

# Shorter, analyst-facing aliases for order fact columns.
_ANALYST_NAMES = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "carrier_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_ts",
    "total_order_value": "gmv",
}

# Order fulfillment stages, mapped to their start and end timestamp columns.
STAGES = {
    "approve": ("purchase_ts", "approved_ts"),
    "pack": ("approved_ts", "carrier_ts"),
    "transit": ("carrier_ts", "delivered_ts"),
}


def with_analyst_names(orders: DataFrame) -> DataFrame:
    """Rename any order fact columns present to their analyst-facing aliases, and add ``purchase_date``."""
    return orders.withColumnsRenamed(_ANALYST_NAMES).withColumn(
        "purchase_date", to_date("purchase_ts")
    )


def with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add each item's ``category_name`` from the product dimension, or null if no product matches."""
    return lookup_join(
        items,
        products.select("product_id", "category_name"),
        "product_id",
        salt_by="order_id",
    )


def primary_category() -> Column:
    """Return an aggregate that selects the category of an order's most expensive item with a known product."""
    price_sort_key = sort_key(-col("price"), "order_item_id", "product_id")
    return min_by(
        "category_name", when(col("category_name").isNotNull(), price_sort_key)
    ).alias("category_name")


def score_totals() -> dict[str, Column]:
    """Return count, sum and sum-of-squares aggregates of review scores, for computing means and correlations."""
    score = col("review_score").cast("long")
    return {
        "score_count": count(score),
        "score_total": F.sum(score),
        "score_squares": F.sum((score * score).cast("decimal(19,0)")),
    }


def with_review_totals(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``view_rows`` and the ``score_totals`` aggregates."""
    orders_with_totals = with_totals(
        orders, reviews, {"view_rows": count("*"), **score_totals()}
    )
    return orders_with_totals.withColumn("view_rows", greatest("view_rows", lit(1)))


def with_view_rows(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add only ``view_rows``. Counts are joined for just the few multi-review orders, and broadcast if small enough."""
    review_counts = reviews.groupBy("order_id").agg(count("*").alias("view_rows"))
    multi_review_orders = materialize_unless_small(
        review_counts.filter(col("view_rows") > 1), "repeated_orders"
    )
    return orders.join(multi_review_orders, "order_id", "left").fillna({"view_rows": 1})


def latest_purchase_date(orders: DataFrame) -> Column:
    """Return the latest purchase date (the as-of date) as a scalar subquery over raw orders or the order fact table."""
    return orders.select(to_date(F.max("order_purchase_timestamp"))).scalar()


def view_gmv() -> Column:
    """Return an order's GMV weighted by its row count in the order metrics view."""
    return col("gmv") * col("view_rows")


def order_metrics(
    orders: DataFrame, reviews: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Build the order metrics view: one row per order and review. Unreviewed orders get one row with a null score.

    ``orders`` must use analyst-facing column names and include customer location, item totals and primary category.
    ``keys_from`` is the source table of ``reviews``, for when ``reviews`` is not materialized.
    """
    scores = reviews.select("order_id", "review_id", "review_score")
    return lookup_join(
        scores, orders, "order_id", "right", salt_by="review_id", keys_from=keys_from
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_date",
        "purchase_ts",
        "approved_ts",
        "carrier_ts",
        "delivered_ts",
        "estimated_ts",
        "customer_city",
        "customer_state",
        "category_name",
        "gmv",
        "total_freight",
        "items_count",
        "actual_lead_time_days",
        "delivery_gap_days",
        "is_late_delivery",
        "review_score",
        nps_bucket("review_score").alias("nps_bucket"),
    )


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` for SQL queries, and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
