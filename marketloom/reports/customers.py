"""Buyers over time. A person is a ``customer_unique_id``; a ``customer_id`` is, as a rule, used for one order only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    min_by,
    struct,
    unix_date,
    when,
)

from marketloom.functions.numeric import (
    MONEY,
    flag,
    money_total,
    safe_divide,
    share_of_total,
)
from marketloom.functions.rules import DELIVERED, buyer_type, has_status
from marketloom.functions.temporal import (
    days_between,
    descending_time_key,
    month_label,
    month_start,
    months_between,
)
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import (
    assign_sorted_blocks,
    with_quantile_buckets,
    with_lag_and_lead,
)
from marketloom.operators.selection import sort_key
from marketloom.operators.sizes import materialize_unless_small
from marketloom.sources.scratch import checkpoint

CUSTOMER_KEY = "customer_unique_id"

_PURCHASE_SORT_COLUMNS = ("purchase_ts", "order_id")


def dated_purchases(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null customer key and purchase timestamp."""
    return orders.filter(col(CUSTOMER_KEY).isNotNull() & col("purchase_ts").isNotNull())


def retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count one-time and repeat buyers across all order statuses. Null customer keys are grouped as one buyer."""
    return (
        orders.groupBy("customer_id")
        .count()
        .join(customers, "customer_id")
        .groupBy(CUSTOMER_KEY)
        .agg(F.sum("count").alias("orders"))
        .groupBy(buyer_type("orders").alias("buyer_type"))
        .agg(count("*").alias("customer_count"))
        .withColumn("share_of_base", share_of_total("customer_count"))
        .orderBy("buyer_type")
    )


def customer_360(orders: DataFrame, as_of: Column) -> DataFrame:
    """Summarize each customer's order count, GMV, first and last purchase, latest state and mean review score."""
    latest_order_key = sort_key(descending_time_key(col("purchase_ts")), "order_id")
    customer_metrics = (
        orders.filter(col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            count("*").alias("orders"),
            money_total("gmv").alias("gmv"),
            F.min("purchase_ts").alias("first_purchase"),
            F.max("purchase_ts").alias("last_purchase"),
            min_by("customer_state", latest_order_key).alias("last_state"),
            safe_divide(F.sum("score_total"), F.sum("score_count")).alias(
                "avg_review_score"
            ),
        )
    )
    recency = days_between("last_purchase", as_of).alias("recency_days")
    return customer_metrics.select(
        CUSTOMER_KEY,
        "orders",
        "gmv",
        "first_purchase",
        "last_purchase",
        recency,
        "last_state",
        "avg_review_score",
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    cohort_activity = (
        dated_purchases(orders)
        .groupBy(CUSTOMER_KEY)
        .agg(collect_set(month_start("purchase_date")).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", months_between("cohort", "month").alias("months_since"))
        .agg(count("*").alias("active_buyers"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "active_buyers",
        cohort_size.alias("cohort_size"),
        safe_divide("active_buyers", cohort_size).alias("retention"),
    )


def churn_by_first_experience(
    orders: DataFrame, latest_reviews: DataFrame, items: DataFrame, scorecard: DataFrame
) -> DataFrame:
    """Compute churn rate and spend by the first order's delivery outcome, NPS bucket and seller risk."""
    delivery = when(col("is_delivered") == 0, "undelivered").when(
        col("is_late_delivery") == 1, "late"
    )
    order_details = struct(
        "order_id", delivery.otherwise("not_late").alias("delivery"), "gmv"
    )
    customer_metrics = (
        dated_purchases(orders)
        .groupBy(CUSTOMER_KEY)
        .agg(
            min_by(order_details, struct(*_PURCHASE_SORT_COLUMNS)).alias("first"),
            count("*").alias("orders"),
            F.sum("gmv").alias("spent"),
        )
    )
    risk_sellers = materialize_unless_small(
        scorecard.filter(col("seller_segment") == "RISK").select("seller_id"),
        "risk_sellers",
    )
    risk_orders = (
        lookup_join(items, risk_sellers, "seller_id", "left_semi", salt_by="order_id")
        .groupBy("order_id")
        .count()
    )
    return (
        customer_metrics.select("first.*", "orders", "spent")
        .join(latest_reviews.select("order_id", "nps_bucket"), "order_id", "left")
        .join(risk_orders, "order_id", "left")
        .groupBy(
            "delivery", "nps_bucket", col("count").isNotNull().alias("risk_seller")
        )
        .agg(
            count("*").alias("buyers"),
            avg(flag(col("orders") == 1)).alias("churn_rate"),
            money_total("gmv").alias("first_gmv"),
            money_total(col("spent") - col("gmv")).alias("later_gmv"),
            safe_divide(F.sum("spent"), count("*")).alias("lifetime_value"),
        )
    )


def win_back_customers(orders: DataFrame, as_of: Column) -> DataFrame:
    """Return customers whose only order was delivered, with the order details and days since purchase."""
    order_details = struct(
        "order_id",
        "customer_state",
        "category_name",
        "gmv",
        "purchase_date",
        "order_status",
    )
    return (
        orders.filter(col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(count("*").alias("orders"), any_value(order_details).alias("only_order"))
        .filter(col("orders") == 1)
        .select(CUSTOMER_KEY, "only_order.*")
        .filter(has_status(DELIVERED))
        .withColumn("days_since_purchase", days_between("purchase_date", as_of))
        .drop("purchase_date", "order_status")
    )


def rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) on delivered orders; higher is better."""
    customer_metrics = (
        dated_purchases(orders)
        .filter(has_status(DELIVERED))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max("purchase_date").alias("last_purchase_date"),
            count("*").alias("orders"),
            money_total("gmv").alias("gmv"),
        )
    )
    measures = {
        "recency_score": unix_date("last_purchase_date").cast(MONEY),
        "frequency_score": col("orders").cast(MONEY),
        "monetary_score": col("gmv"),
    }
    return with_quantile_buckets(customer_metrics, measures, num_buckets)


def days_to_next_order(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically and add the next order's ID and the days until it."""
    purchases = assign_sorted_blocks(
        dated_purchases(orders).select(CUSTOMER_KEY, *_PURCHASE_SORT_COLUMNS),
        [CUSTOMER_KEY, *_PURCHASE_SORT_COLUMNS],
    )
    return with_lag_and_lead(
        purchases, CUSTOMER_KEY, _PURCHASE_SORT_COLUMNS, struct(*_PURCHASE_SORT_COLUMNS)
    ).select(
        "order_id",
        CUSTOMER_KEY,
        col("position").alias("order_no"),
        col("next.order_id").alias("next_order_id"),
        days_between("purchase_ts", "next.purchase_ts").alias("days_to_next"),
    )


def address_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of a customer's consecutive orders to the same address.

    Each version is valid until the next one starts. A first pass keeps only boundary rows: the first order
    of each run and each customer's last order. Run lengths are derived from the next boundary's order number.
    """
    address = struct(
        col("customer_zip").alias("customer_zip_code_prefix"),
        "customer_city",
        "customer_state",
    )
    purchases = dated_purchases(orders).select(
        CUSTOMER_KEY, *_PURCHASE_SORT_COLUMNS, address.alias("address")
    )
    blocks = assign_sorted_blocks(purchases, [CUSTOMER_KEY, *_PURCHASE_SORT_COLUMNS])
    boundaries = checkpoint(
        with_lag_and_lead(blocks, CUSTOMER_KEY, _PURCHASE_SORT_COLUMNS, col("address"))
        .withColumn("starts_run", ~col("address").eqNullSafe(col("previous")))
        .filter(col("starts_run") | col("next").isNull())
        .withColumnRenamed("position", "order_no")
        .drop("previous", "next")
    )
    runs = with_lag_and_lead(
        boundaries,
        CUSTOMER_KEY,
        ["order_no"],
        struct("order_no", "purchase_ts", "starts_run"),
    )
    next_starts_run = col("next.starts_run")
    last_order_no = coalesce(
        col("next.order_no") - next_starts_run.cast("int"), "order_no"
    )
    return runs.filter("starts_run").select(
        CUSTOMER_KEY,
        col("position").cast("int").alias("version"),
        "address.*",
        col("purchase_ts").alias("valid_from"),
        when(next_starts_run, col("next.purchase_ts")).alias("valid_to"),
        (last_order_no - col("order_no") + 1).alias("orders"),
    )
