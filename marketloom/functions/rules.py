"""Marketplace business rules shared by the warehouse, reports and streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from marketloom.functions.numeric import as_column, flag
from marketloom.functions.temporal import days_between

# Order statuses with special handling. Matching is exact: 'Delivered' is a different status.
DELIVERED = "delivered"
SHIPPED = "shipped"
CANCELED = ("canceled", "unavailable")

# Review score thresholds (on a 1-5 scale) for classifying a buyer as a detractor or a promoter.
MAX_DETRACTOR_SCORE = 2
MIN_PROMOTER_SCORE = 4

# Delivery speed bands from fastest to slowest, mapping each label to its inclusive lower bound in days.
SPEED_BANDS = {
    "0-5 Days (Fast)": 0,
    "6-10 Days (Normal)": 6,
    "11-20 Days (Slow)": 11,
    "20+ Days (Critical)": 21,
}


def order_measures() -> dict[str, Column]:
    """Return the delivery measures and status flags derived from an order's eight source columns.

    Lead time is null if delivery precedes purchase. The gap is positive for an early delivery.
    The late flag compares full timestamps and is 0 if either is null.
    """
    status = col("order_status")
    purchase_ts = col("order_purchase_timestamp")
    delivery_ts = col("order_delivered_customer_date")
    estimated_ts = col("order_estimated_delivery_date")
    return {
        "actual_lead_time_days": when(
            delivery_ts >= purchase_ts, days_between(purchase_ts, delivery_ts)
        ),
        "delivery_gap_days": days_between(delivery_ts, estimated_ts),
        "is_delivered": flag(status == DELIVERED),
        "is_canceled": flag(status.isin(*CANCELED)),
        "is_late_delivery": flag(delivery_ts > estimated_ts),
    }


def has_status(status: str = DELIVERED) -> Column:
    return col("order_status") == status


def is_detractor(score: Column | str) -> Column:
    return as_column(score) <= MAX_DETRACTOR_SCORE


def is_promoter(score: Column | str) -> Column:
    return as_column(score) >= MIN_PROMOTER_SCORE


def nps_bucket(score: Column | str) -> Column:
    """Classify a score as Promoter, Detractor or Passive. A null score is Passive."""
    return (
        when(is_promoter(score), "Promoter")
        .when(is_detractor(score), "Detractor")
        .otherwise("Passive")
    )


def speed_band(days_col: str, bands: Mapping[str, int] = SPEED_BANDS) -> Column:
    """Return the label of the slowest band whose lower bound is at most the value of ``days_col``."""
    return coalesce(
        *(when(col(days_col) >= bands[label], label) for label in reversed(list(bands)))
    )


def buyer_type(order_count_col: str) -> Column:
    return when(col(order_count_col) > 1, "Repeat Buyer").otherwise("One-Time Buyer")


def load_status(row_count_col: str) -> Column:
    return when(col(row_count_col) > 0, "OK").otherwise("EMPTY - CHECK IMPORT")


@dataclass(frozen=True)
class SellerSegments:
    """Order count and rating thresholds for segmenting sellers as RISK or STAR."""

    orders_above: int = 50
    risk_below: float = 3.0
    star_above: float = 4.5

    def label(self, order_count_col: str, rating_col: str) -> Column:
        """Classify a seller as RISK, STAR or Normal. A seller without a rating is Normal."""
        eligible_rating = when(
            col(order_count_col) > self.orders_above, col(rating_col)
        )
        return (
            when(eligible_rating < self.risk_below, "RISK")
            .when(eligible_rating > self.star_above, "STAR")
            .otherwise("Normal")
        )
