"""Data quality checks on the order summary for issues that distort delivery and revenue metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from marketloom.functions.numeric import MONEY, money_sum, money_total
from marketloom.functions.rules import DELIVERED, has_status
from marketloom.functions.temporal import elapsed_seconds, month_label, month_start
from marketloom.warehouse.semantic import view_gmv

# Maps each anomaly to (timestamp column to check, timestamp column it must not precede).
_TIMESTAMP_ORDER_CHECKS = {
    "approved_before_purchase": ("approved_ts", "purchase_ts"),
    "carrier_before_approval": ("carrier_ts", "approved_ts"),
    "delivered_before_carrier": ("delivered_ts", "carrier_ts"),
    "delivered_before_purchase": ("delivered_ts", "purchase_ts"),
}


def timeline_anomalies(orders: DataFrame) -> DataFrame:
    """Return one row per order and timestamp anomaly, with ``seconds_early`` set for out-of-order events."""

    def flag_anomaly(
        problem: str, condition: Column, seconds_early: Column | None = None
    ) -> Column:
        details = struct(
            lit(problem).alias("problem"),
            lit(seconds_early).cast("long").alias("seconds_early"),
        )
        return when(condition, details)

    is_delivered = col("is_delivered") == 1
    has_delivery_time = col("delivered_ts").isNotNull()
    anomalies = array(
        *(
            flag_anomaly(
                problem,
                col(ts_col) < col(prior_ts_col),
                elapsed_seconds(ts_col, prior_ts_col),
            )
            for problem, (ts_col, prior_ts_col) in _TIMESTAMP_ORDER_CHECKS.items()
        ),
        flag_anomaly("no_purchase_time", col("purchase_ts").isNull()),
        flag_anomaly("delivered_without_time", is_delivered & ~has_delivery_time),
        flag_anomaly("time_without_delivered", has_delivery_time & ~is_delivered),
    )
    return orders.select("order_id", inline(anomalies)).filter(
        col("problem").isNotNull()
    )


def review_fanout(orders: DataFrame) -> DataFrame:
    """Compare monthly delivered orders and revenue at order grain with the view, which has one row per review."""
    monthly = (
        orders.filter(has_status(DELIVERED))
        .groupBy(month_start("purchase_date").alias("purchase_month"))
        .agg(
            count("*").alias("orders"),
            F.sum("view_rows").alias("view_rows"),
            count_if(col("view_rows") > 1).alias("multi_review_orders"),
            money_total("gmv").alias("order_gmv"),
            money_total(view_gmv()).alias("view_gmv"),
        )
    )
    overstated_gmv = (col("view_gmv") - col("order_gmv")).cast(MONEY)
    return monthly.withColumns(
        {
            "purchase_month": month_label("purchase_month"),
            "overstated_gmv": overstated_gmv,
        }
    )


def revenue_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile seller report revenue (the sum of all item prices) with sales report revenue, step by step.

    The steps exclude orphan items, exclude undelivered orders, and then apply the view's fan-out
    of orders with multiple reviews. ``change`` is the difference from the previous step.
    """
    value = col("item_value")
    delivered_value = when(has_status(DELIVERED), value)
    measures = {
        "all_items": value,
        "known_orders": when(col("view_rows").isNotNull(), value),
        "delivered_orders": delivered_value,
        "delivered_view_rows": delivered_value * col("view_rows"),
    }
    step = col("index") + 1
    return (
        items.groupBy("order_id")
        .agg(money_sum("price").alias("item_value"))
        .join(orders, "order_id", "left")
        .agg(array(*map(money_total, measures.values())).alias("totals"))
        .select("totals", posexplode("totals").alias("index", "revenue"))
        .select(
            step.alias("step"),
            element_at(lit(list(measures)), step).alias("measure"),
            "revenue",
            (col("revenue") - get("totals", col("index") - 1))
            .cast(MONEY)
            .alias("change"),
        )
    )
