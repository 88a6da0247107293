"""Customer satisfaction reports: review scores, NPS and the effect of delivery speed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc_nulls_last, sqrt

from marketloom.functions import rules
from marketloom.functions.numeric import integer_mean, safe_divide
from marketloom.functions.rules import DELIVERED, SPEED_BANDS, has_status
from marketloom.functions.temporal import month_label, month_start


def speed_vs_review(
    orders: DataFrame,
    bands: Mapping[str, int] = SPEED_BANDS,
    status: str = DELIVERED,
    exact: bool = False,
) -> DataFrame:
    """Return the view row count and mean score per delivery speed band, highest score first, then fastest band.

    The score is an integer unless ``exact`` is set.
    """
    lead_time_col = "actual_lead_time_days"
    return (
        orders.filter(has_status(status) & col(lead_time_col).isNotNull())
        .groupBy(rules.speed_band(lead_time_col, bands).alias("delivery_speed_bucket"))
        .agg(
            F.sum("view_rows").alias("orders"),
            integer_mean(F.sum("score_total"), F.sum("score_count"), exact).alias(
                "avg_review_score"
            ),
            F.min(lead_time_col).alias("fewest_days"),
        )
        .orderBy(desc_nulls_last("avg_review_score"), "fewest_days")
        .drop("fewest_days")
    )


def nps_by_state_month(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return promoters, passives, detractors and the net promoter score per customer state and purchase month."""
    review_counts = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count_if(rules.is_promoter("review_score")).alias("promoters"),
        count_if(rules.is_detractor("review_score")).alias("detractors"),
    )
    promoters = col("promoters")
    detractors = col("detractors")
    return (
        orders.join(review_counts, "order_id")
        .groupBy("customer_state", month_start("purchase_date").alias("month"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("reviews", "promoters", "detractors")
            )
        )
        .select(
            "customer_state",
            month_label("month").alias("purchase_month"),
            promoters,
            (col("reviews") - promoters - detractors).alias("passives"),
            detractors,
            safe_divide((promoters - detractors) * 100, "reviews").alias("nps"),
        )
    )


def speed_review_correlation(orders: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of delivery days and review score per state, or null if either is constant.

    Uses exact integer sums, so zero variance is detected without a floating-point tolerance.
    """
    lead_days = col("actual_lead_time_days").cast("long")
    score_count = col("score_count")
    sums = (
        orders.filter(has_status(DELIVERED) & lead_days.isNotNull() & (score_count > 0))
        .groupBy("customer_state")
        .agg(
            F.sum(score_count).alias("pairs"),
            F.sum(lead_days * score_count).alias("days"),
            F.sum("score_total").alias("score"),
            F.sum(lead_days * lead_days * score_count).alias("days_by_days"),
            F.sum(lead_days * col("score_total")).alias("days_by_score"),
            F.sum("score_squares").alias("score_by_score"),
        )
    )

    def comoment(x_col: str, y_col: str) -> Column:
        n, sum_xy, sum_x, sum_y = (
            col(name).cast("decimal(38,0)")
            for name in ("pairs", f"{x_col}_by_{y_col}", x_col, y_col)
        )
        return (n * sum_xy - sum_x * sum_y).cast("double")

    denominator = sqrt(comoment("days", "days") * comoment("score", "score"))
    return sums.select(
        "customer_state",
        "pairs",
        safe_divide("days", "pairs").alias("avg_lead_days"),
        safe_divide("score", "pairs").alias("avg_score"),
        safe_divide(comoment("days", "score"), denominator).alias("correlation"),
    )
