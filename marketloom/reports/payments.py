"""Payment reports: method mix, approval friction and revenue leakage from undelivered orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
)

from marketloom.functions.formatting import format_currency, format_percent
from marketloom.functions.numeric import (
    flag,
    money_sum,
    money_total,
    safe_divide,
    share_of_total,
)
from marketloom.functions.rules import DELIVERED
from marketloom.functions.temporal import hours_between, month_label, month_start
from marketloom.operators.joins import lookup_join
from marketloom.warehouse.facts import with_payment_totals


def method_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each payment method's volume and share of all orders, sorted by descending volume.

    An order may use several methods, so the shares can add up to more than 1.
    """
    total_orders = orders.agg(count("*")).scalar()
    return (
        payments.groupBy("payment_type")
        .agg(
            money_sum("payment_value").alias("total_volume"),
            count_distinct("order_id").alias("orders"),
        )
        .select(
            "payment_type",
            "total_volume",
            safe_divide("orders", total_orders).alias("order_share"),
        )
        .orderBy(desc_nulls_last("total_volume"), asc_nulls_last("payment_type"))
    )


def monthly_method_mix_text(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each method's volume and order share per purchase month, formatted as currency and percent strings."""
    order_months = orders.filter(col("purchase_ts").isNotNull()).select(
        "order_id", month_start("purchase_ts").alias("month")
    )
    monthly_order_counts = order_months.groupBy("month").agg(
        count("*").alias("all_orders")
    )
    return (
        lookup_join(
            payments, order_months, "order_id", "inner", salt_by="payment_value"
        )
        .groupBy("month", "payment_type")
        .agg(
            money_sum("payment_value").alias("volume"),
            count_distinct("order_id").alias("orders"),
        )
        .join(monthly_order_counts, "month")
        .select(
            month_label("month").alias("purchase_month"),
            "payment_type",
            format_currency("volume").alias("total_volume"),
            format_percent(safe_divide("orders", "all_orders")).alias("order_share"),
        )
        .orderBy("purchase_month", asc_nulls_last("payment_type"))
    )


def method_friction(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the mean approval time and the canceled and unapproved order rates per payment method."""
    outcomes = orders.select(
        "order_id",
        "is_canceled",
        flag(col("approved_ts").isNull()).alias("is_unapproved"),
        hours_between("purchase_ts", "approved_ts").alias("hours_to_approve"),
    )
    return (
        lookup_join(payments, outcomes, "order_id", "inner", salt_by="payment_value")
        .select("payment_type", *outcomes.columns)
        .distinct()
        .groupBy("payment_type")
        .agg(
            count("*").alias("orders"),
            avg("is_canceled").alias("canceled_rate"),
            avg("is_unapproved").alias("unapproved_rate"),
            avg("hours_to_approve").alias("avg_hours_to_approve"),
        )
    )


def revenue_leakage(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate GMV and amount paid for each order status other than delivered."""
    return (
        with_payment_totals(orders, payments)
        .groupBy("order_status")
        .agg(
            count("*").alias("orders"),
            money_total("gmv").alias("gmv"),
            money_total("total_paid").alias("paid"),
        )
        .withColumn("share_of_gmv", share_of_total("gmv"))
        .filter(~col("order_status").eqNullSafe(DELIVERED))
    )
