"""Order outcome models. Each trains on data before a ``cutoff`` and scores orders placed on or after it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expm1, log1p, sqrt, to_date, when

from marketloom.functions.numeric import flag
from marketloom.functions.rules import DELIVERED, has_status, is_detractor
from marketloom.functions.temporal import days_between
from marketloom.models.features import basket_features, log_scale
from marketloom.models.training import Features, predict_probability, predict_value

CUTOFF = date(2018, 6, 1)


def late_probability(orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each new order's probability of late delivery. ``orders`` comes from ``with_basket_and_route``."""
    label = when(
        _delivered_before(cutoff) & col("estimated_ts").isNotNull(),
        col("is_late_delivery"),
    )
    scores = predict_probability(
        _examples(orders, label, cutoff), "order_id", _purchase_time_features()
    )
    return scores.withColumnRenamed("prediction", "late_probability")


def predict_delivery_days(orders: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each new order's delivery time in days. ``orders`` comes from ``with_basket_and_route``.

    The target is log-transformed, so the model predicts a typical delivery time rather than a mean
    inflated by a few very slow deliveries.
    """
    label = when(_delivered_before(cutoff), log1p("actual_lead_time_days"))
    scores = predict_value(
        _examples(orders, label, cutoff), "order_id", _purchase_time_features()
    )
    return scores.select("order_id", expm1("prediction").alias("predicted_days"))


def detractor_probability(
    orders: DataFrame, reviews: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new order's probability of a negative review, given its delivery status and timing so far.

    ``orders`` comes from ``with_basket``, and ``reviews`` holds the latest version of each review.
    Each order is one example regardless of its review count, labelled with its fraction of negative reviews.
    """
    detractor_rates = (
        reviews.filter(
            (to_date("review_creation_date") < cutoff) & col("review_score").isNotNull()
        )
        .groupBy("order_id")
        .agg(avg(flag(is_detractor("review_score"))).alias("bad_share"))
    )
    label = when(col("purchase_date") < cutoff, col("bad_share"))
    delivery_features = {
        "is_delivered": col("is_delivered"),
        "is_canceled": col("is_canceled"),
        "is_late": col("is_late_delivery"),
        "days_taken": log_scale("actual_lead_time_days"),
        "days_early": log_scale("delivery_gap_days"),
    }
    features = Features(
        {**basket_features(), **delivery_features},
        ["seller_id", "category_name", "customer_state"],
    )
    examples = _examples(
        orders.join(detractor_rates, "order_id", "left"), label, cutoff
    )
    return predict_probability(examples, "order_id", features).withColumnRenamed(
        "prediction", "detractor_probability"
    )


def _purchase_time_features() -> Features:
    route_features = {
        "promised_days": log_scale(days_between("purchase_ts", "estimated_ts")),
        "distance": log_scale("distance_km"),
        "distance_root": sqrt("distance_km"),
        "within_state": flag(col("seller_state") == col("customer_state")),
    }
    return Features(
        {**basket_features(), **route_features},
        ["seller_id", "seller_state", "customer_state"],
    )


def _delivered_before(cutoff: date) -> Column:
    return (
        has_status(DELIVERED)
        & (col("purchase_date") < cutoff)
        & (to_date("delivered_ts") < cutoff)
    )


def _examples(orders: DataFrame, label: Column, cutoff: date) -> DataFrame:
    """Return the labelled training orders, all from before the cutoff, together with the orders to score."""
    return orders.withColumn("label", label).filter(
        col("label").isNotNull() | (col("purchase_date") >= cutoff)
    )
