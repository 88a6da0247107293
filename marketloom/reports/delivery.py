"""Delivery reports: lead times, late delivery rates and order backlog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    date_add,
    date_sub,
    desc_nulls_last,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from marketloom.functions.formatting import format_percent
from marketloom.functions.numeric import (
    flag,
    money_total,
    safe_divide,
    truncated_divide,
    weighted_mean,
)
from marketloom.functions.rules import DELIVERED, has_status
from marketloom.functions.temporal import (
    HOURS_PER_DAY,
    days_between,
    explode_date_range,
    hours_between,
)
from marketloom.operators.joins import lookup_join
from marketloom.warehouse.semantic import STAGES


def global_late_rate(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Compute the late delivery rate, weighted by ``view_rows``. Orders with missing timestamps count as on time."""
    late_rate = weighted_mean("is_late_delivery", "view_rows")
    return orders.filter(has_status(status)).agg(late_rate.alias("late_delivery_rate"))


def delivery_by_state(
    orders: DataFrame,
    top: int = 5,
    rows_above: int = 100,
    status: str = DELIVERED,
    exact: bool = False,
    rank_as_text: bool = False,
) -> DataFrame:
    """Return the states with the highest late rate, among those with more than ``rows_above`` view rows.

    The mean delivery time is in whole days unless ``exact`` is set. ``rank_as_text`` sorts the formatted
    percentage lexicographically (9.76% ranks above 12.00%), to reconcile with reports that sort that way.
    """
    sort_col = format_percent("late_rate") if rank_as_text else col("late_rate")
    return (
        orders.filter(has_status(status))
        .groupBy("customer_state")
        .agg(
            count("*").alias("orders"),
            weighted_mean("actual_lead_time_days", "view_rows", exact).alias(
                "avg_days_to_deliver"
            ),
            weighted_mean("is_late_delivery", "view_rows").alias("late_rate"),
            F.sum("view_rows").alias("counted_rows"),
        )
        .filter(col("counted_rows") > rows_above)
        .drop("counted_rows")
        .orderBy(sort_col.desc(), asc_nulls_last("customer_state"))
        .limit(top)
    )


def logistics_breakdown(
    orders: DataFrame, top: int = 5, status: str = DELIVERED, exact: bool = False
) -> DataFrame:
    """Compute mean approval, packing and transit days for the states with the slowest transit.

    Unless ``exact`` is set, each mean is truncated to whole hours, then converted to days and truncated
    to six decimal places.
    """

    def mean_days(stage: str) -> Column:
        hours = weighted_mean(hours_between(*STAGES[stage]), "view_rows", exact)
        return (
            hours / HOURS_PER_DAY
            if exact
            else truncated_divide(hours, HOURS_PER_DAY, decimals=6)
        )

    return (
        orders.filter(has_status(status))
        .groupBy("customer_state")
        .agg(
            mean_days("approve").alias("days_to_approve"),
            mean_days("pack").alias("days_to_pack"),
            mean_days("transit").alias("days_in_transit"),
        )
        .orderBy(desc_nulls_last("days_in_transit"), asc_nulls_last("customer_state"))
        .limit(top)
    )


def delivery_time_vs_estimate(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 95)
) -> DataFrame:
    """Compute exact delivery time percentiles and the mean promised delivery time per state.

    Percentiles come from a histogram with one row per state and lead time, which avoids sorting a state's orders.
    """
    promised_days = days_between("purchase_ts", "estimated_ts")
    histogram = (
        orders.filter(has_status(DELIVERED) & col("actual_lead_time_days").isNotNull())
        .groupBy("customer_state", col("actual_lead_time_days").alias("days"))
        .agg(
            count("*").alias("orders"),
            F.sum(promised_days).alias("promised_total"),
            count(promised_days).alias("promised_count"),
        )
    )
    state_window = Window.partitionBy("customer_state")
    cumulative = histogram.withColumns(
        {
            "arrived": F.sum("orders").over(state_window.orderBy("days")),
            "in_state": F.sum("orders").over(state_window),
        }
    )

    def percentile_days(percentile: int) -> Column:
        reaches_percentile = col("arrived") * 100 >= col("in_state") * percentile
        return F.min(when(reaches_percentile, col("days"))).alias(f"p{percentile}_days")

    return cumulative.groupBy("customer_state").agg(
        F.sum("orders").alias("orders"),
        *map(percentile_days, percentiles),
        safe_divide(F.sum("promised_total"), F.sum("promised_count")).alias(
            "avg_promised_days"
        ),
    )


def delivery_lanes(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate delivered orders by lane (seller state to customer state). An order counts once per lane it uses."""
    lane_cols = ("seller_state", "customer_state")
    outcome_cols = ("actual_lead_time_days", "is_late_delivery")
    delivered = orders.filter(has_status(DELIVERED)).select(
        "order_id", "customer_state", *outcome_cols
    )
    seller_items = lookup_join(
        items,
        sellers.select("seller_id", "seller_state"),
        "seller_id",
        salt_by="order_id",
    )
    return (
        lookup_join(
            seller_items,
            delivered,
            "order_id",
            "inner",
            salt_by="freight_value",
            keys_from=items,
        )
        .groupBy("order_id", *lane_cols, *outcome_cols)
        .agg(F.sum("freight_value").alias("freight"))
        .groupBy(*lane_cols)
        .agg(
            count("*").alias("orders"),
            money_total("freight").alias("freight"),
            avg("actual_lead_time_days").alias("avg_lead_days"),
            avg("is_late_delivery").alias("late_rate"),
        )
    )


def open_order_backlog(orders: DataFrame, as_of: Column) -> DataFrame:
    """Count open and overdue orders per state at the end of each day up to ``as_of``.

    To avoid exploding an order into one row per open day, each order emits up to three events (opened,
    overdue and closed). The backlog is the running sum of a state's daily deltas.
    """
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = _backlog_changes(orders).select(
        "customer_state",
        "day",
        date_sub(lead("day").over(state_window), 1).alias("until"),
        F.sum("opened").over(state_window).alias("open_orders"),
        F.sum("fell_overdue").over(state_window).alias("overdue_orders"),
    )
    return (
        running_totals.withColumn("until", least("until", as_of))
        .filter((col("open_orders") > 0) & (col("day") <= col("until")))
        .select(
            explode_date_range("day", "until").alias("backlog_date"),
            "customer_state",
            "open_orders",
            "overdue_orders",
        )
    )


def _backlog_changes(orders: DataFrame) -> DataFrame:
    """Compute the net change in open and overdue orders per state and day."""
    open_date = col("purchase_date")
    close_date = to_date("delivered_ts")
    still_open = close_date.isNull() & (col("is_delivered") == 0)
    ever_open = (
        open_date.isNotNull()
        & (col("is_canceled") == 0)
        & (still_open | (close_date > open_date))
    )
    overdue_date = greatest(open_date, date_add(to_date("estimated_ts"), 1))
    ever_overdue = col("estimated_ts").isNotNull() & (
        still_open | (close_date > overdue_date)
    )

    def build_event(
        day: Column, open_delta: int, overdue_delta: Column | int
    ) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("opened"),
            lit(overdue_delta).alias("fell_overdue"),
        )

    events = array(
        build_event(open_date, 1, 0),
        build_event(when(ever_overdue, overdue_date), 0, 1),
        build_event(close_date, -1, -flag(ever_overdue)),
    )
    return (
        orders.filter(ever_open)
        .select("customer_state", inline(events))
        .filter(col("day").isNotNull())
        .groupBy("customer_state", "day")
        .agg(
            F.sum("opened").alias("opened"), F.sum("fell_overdue").alias("fell_overdue")
        )
    )
