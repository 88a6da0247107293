"""Seller reports: revenue concentration, ratings and dispatch delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from marketloom.functions.numeric import (
    money_sum,
    money_total,
    coalesce_zero,
    safe_divide,
    share_of_total,
)
from marketloom.functions.rules import DELIVERED, SellerSegments, has_status
from marketloom.functions.temporal import elapsed_hours
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import tile, with_running_totals

DEFAULT_SEGMENTS = SellerSegments()


def seller_revenue(items: DataFrame) -> DataFrame:
    """Return ``revenue`` per seller ID, including unknown sellers. It is null if all of a seller's prices are null."""
    return items.groupBy("seller_id").agg(money_sum("price").alias("revenue"))


def revenue_ranking(items: DataFrame, num_tiers: int = 10) -> DataFrame:
    """Return each seller's revenue rank, tier and cumulative share of total revenue."""
    share = safe_divide("cumulative", "cumulative_overall").alias("cumulative_share")
    return _rank_by_revenue(items, num_tiers).select(
        "seller_id", "revenue", "position", "decile", share
    )


def revenue_concentration(items: DataFrame, num_tiers: int = 10) -> DataFrame:
    """Return revenue and share of total revenue for each equal-sized seller tier, top sellers first."""
    return (
        _rank_by_revenue(items, num_tiers)
        .groupBy("decile")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            safe_divide(F.sum("revenue"), F.max("cumulative_overall")).alias(
                "share_of_total"
            ),
        )
        .orderBy("decile")
    )


def _rank_by_revenue(items: DataFrame, num_tiers: int) -> DataFrame:
    sort_order = [desc_nulls_last("revenue"), asc_nulls_last("seller_id")]
    increments = {"position": lit(1), "cumulative": col("revenue")}
    ranked = with_running_totals(seller_revenue(items), sort_order, increments)
    return ranked.withColumn("decile", tile("position", "position_overall", num_tiers))


def performance_matrix(
    sellers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    top: int = 30,
    orders_above: int = 20,
    segments: SellerSegments = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Rate and segment the top known sellers by order count, among those with more than ``orders_above`` orders."""
    outcomes = reviews.select(
        "order_id", "review_score", lit(None).cast("int").alias("is_late_delivery")
    )
    return (
        _aggregate_seller_metrics(items, outcomes)
        .filter(col("orders") > orders_above)
        .join(sellers.select("seller_id"), "seller_id")
        .withColumn("seller_segment", segments.label("orders", "rating"))
        .select(
            "seller_id", "orders", col("rating").cast("decimal(12,2)"), "seller_segment"
        )
        .orderBy(desc("orders"), "seller_id")
        .limit(top)
    )


def scorecard(
    sellers: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    segments: SellerSegments = DEFAULT_SEGMENTS,
) -> DataFrame:
    """Return order count, revenue, late rate, rating and segment per known seller, including those with no sales."""
    deliveries = orders.filter(has_status(DELIVERED)).select(
        "order_id", "is_late_delivery"
    )
    outcomes = union_all([reviews.select("order_id", "review_score"), deliveries])
    return sellers.join(
        _aggregate_seller_metrics(items, outcomes), "seller_id", "left"
    ).select(
        "seller_id",
        "seller_state",
        coalesce_zero("orders").alias("orders"),
        coalesce_zero("revenue").alias("revenue"),
        "late_rate",
        "rating",
        segments.label("orders", "rating").alias("seller_segment"),
    )


def segment_revenue(scorecard: DataFrame) -> DataFrame:
    """Return seller count and revenue per segment, to show the revenue impact of removing risky sellers."""
    segments = scorecard.groupBy("seller_segment").agg(
        count("*").alias("sellers"), money_total("revenue").alias("revenue")
    )
    return segments.withColumn("share_of_revenue", share_of_total("revenue")).orderBy(
        "seller_segment"
    )


def _aggregate_seller_metrics(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate orders, revenue, late rate and rating per seller. ``outcomes`` holds review scores and late flags.

    A review counts toward every seller in its order, weighted by that seller's item count in the order.
    """
    order_metrics = outcomes.groupBy("order_id").agg(
        F.sum("review_score").alias("score_total"),
        count("review_score").alias("score_count"),
        F.max("is_late_delivery").alias("is_late_delivery"),
    )
    return (
        lookup_join(items, order_metrics, "order_id", salt_by="seller_id")
        .groupBy("order_id", "seller_id", "is_late_delivery")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("price", "score_total", "score_count")
            )
        )
        .groupBy("seller_id")
        .agg(
            count("order_id").alias("orders"),
            money_sum("price").alias("revenue"),
            avg("is_late_delivery").alias("late_rate"),
            safe_divide(F.sum("score_total"), F.sum("score_count")).alias("rating"),
        )
    )


def dispatch_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the count, rate and average delay of each seller's shipments that missed the carrier deadline.

    A shipment is one seller's part of an order. Its deadline is the latest shipping limit of its items.
    """
    valid_items = items.filter(
        col("seller_id").isNotNull() & col("shipping_limit_date").isNotNull()
    )
    shipped_orders = orders.filter(col("carrier_ts").isNotNull()).select(
        "order_id", "carrier_ts"
    )
    missed_deadline = col("carrier_ts") > col("deadline")
    return (
        lookup_join(
            valid_items, shipped_orders, "order_id", "inner", salt_by="seller_id"
        )
        .groupBy("order_id", "seller_id", "carrier_ts")
        .agg(F.max("shipping_limit_date").alias("deadline"))
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipments"),
            count_if(missed_deadline).alias("missed"),
            safe_divide(count_if(missed_deadline), count("*")).alias("missed_rate"),
            avg(when(missed_deadline, elapsed_hours("deadline", "carrier_ts"))).alias(
                "avg_hours_over"
            ),
        )
    )
