"""Revenue and order volume by category, state and time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    desc,
    first,
    flatten,
    hour,
    inline,
    lag,
    lead,
    lit,
    rank,
    struct,
    transform,
    trunc,
    weekday,
    when,
)

from marketloom.functions.numeric import (
    integer_mean,
    money_total,
    coalesce_zero,
    safe_divide,
    weighted_mean,
)
from marketloom.functions.rules import DELIVERED, has_status
from marketloom.functions.temporal import (
    explode_date_range,
    month_label,
    month_start,
    weekday_name,
)
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join
from marketloom.warehouse.semantic import view_gmv, with_category

TREND_START = date(2017, 1, 1)


def top_categories(
    orders: DataFrame, top: int = 10, status: str = DELIVERED, exact: bool = False
) -> DataFrame:
    """Return the top primary categories by revenue. The average rating is an integer unless ``exact`` is set."""
    categories = (
        orders.filter(has_status(status))
        .groupBy("category_name")
        .agg(
            money_total(view_gmv()).alias("total_revenue"),
            count("*").alias("total_orders"),
            integer_mean(F.sum("score_total"), F.sum("score_count"), exact).alias(
                "avg_rating"
            ),
        )
    )
    return categories.orderBy(
        desc("total_revenue"), asc_nulls_last("category_name")
    ).limit(top)


def freight_ratio(
    orders: DataFrame, top: int = 10, rows_above: int = 500, status: str = DELIVERED
) -> DataFrame:
    """Return the top primary categories by average freight as a percentage of order value.

    Categories with ``rows_above`` view rows or fewer are excluded because the sample is too small.
    """
    freight_pct = weighted_mean(safe_divide("total_freight", "gmv"), "view_rows") * 100
    # Round to nine decimal places first to remove floating-point error, so that an exact half rounds up.
    rounded_pct = freight_pct.cast("decimal(28,9)").cast("decimal(18,1)")
    return (
        orders.filter(has_status(status) & (col("gmv") > 0))
        .groupBy("category_name")
        .agg(
            rounded_pct.alias("avg_freight_pct_of_price"),
            F.sum("view_rows").alias("counted_rows"),
        )
        .filter(col("counted_rows") > rows_above)
        .drop("counted_rows")
        .orderBy(desc("avg_freight_pct_of_price"), asc_nulls_last("category_name"))
        .limit(top)
    )


def category_rank_by_state(orders: DataFrame) -> DataFrame:
    """Rank primary categories by delivered revenue within each state. Ties share a rank."""
    categories = (
        orders.filter(has_status(DELIVERED))
        .groupBy("customer_state", "category_name")
        .agg(count("*").alias("orders"), money_total("gmv").alias("revenue"))
    )
    rank_window = Window.partitionBy("customer_state").orderBy(desc("revenue"))
    return categories.withColumn("revenue_rank", rank().over(rank_window))


def category_revenue_by_item(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered revenue and freight by item category. Unknown products get a null category."""
    delivered = orders.filter(has_status(DELIVERED)).select("order_id")
    return (
        lookup_join(
            with_category(items, products),
            delivered,
            "order_id",
            "left_semi",
            salt_by="price",
            keys_from=items,
        )
        .groupBy("category_name")
        .agg(
            count("*").alias("units"),
            count_distinct("order_id").alias("orders"),
            money_total("price").alias("revenue"),
            money_total("freight_value").alias("freight"),
        )
        .withColumn("freight_ratio", safe_divide("freight", "revenue"))
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Count orders by status, sorted by count descending."""
    counts = orders.groupBy("order_status").agg(count("*").alias("order_count"))
    return counts.orderBy(desc("order_count"), asc_nulls_last("order_status"))


def purchase_heatmap(orders: DataFrame) -> DataFrame:
    """Count view rows by purchase weekday and hour across all statuses, sorted by count descending."""
    return (
        orders.groupBy(
            weekday("purchase_date"), hour("purchase_ts").alias("hour_of_day")
        )
        .agg(
            weekday_name(F.min("purchase_date")).alias("day_of_week"),
            F.sum("view_rows").alias("orders"),
        )
        .select("day_of_week", "hour_of_day", "orders")
        .orderBy(desc("orders"), asc_nulls_last("day_of_week"), "hour_of_day")
    )


def monthly_sales(
    orders: DataFrame, since: date = TREND_START, status: str = DELIVERED
) -> DataFrame:
    """Return revenue per purchase month, most recent first."""
    months = _monthly_revenue(orders, since, status)
    return months.select(month_label("month").alias("sales_month"), "revenue").orderBy(
        desc("sales_month")
    )


def revenue_growth(
    orders: DataFrame, since: date = TREND_START, status: str = DELIVERED
) -> DataFrame:
    """Return each month's revenue as a multiple of the previous calendar month's and the first month's."""
    # The window is unpartitioned, but its input is only one row per month.
    month_window = Window.orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    return _monthly_revenue(orders, since, status).select(
        month_label("month").alias("sales_month"),
        "revenue",
        safe_divide(
            "revenue", when(is_consecutive, lag("revenue").over(month_window))
        ).alias("growth_factor"),
        safe_divide("revenue", first("revenue").over(month_window)).alias(
            "multiple_of_first"
        ),
    )


def _monthly_revenue(orders: DataFrame, since: date, status: str) -> DataFrame:
    filtered = orders.filter(
        has_status(status) & (col("purchase_ts") >= lit(since).cast("timestamp_ntz"))
    )
    return filtered.groupBy(month_start("purchase_date").alias("month")).agg(
        money_total(view_gmv()).alias("revenue")
    )


def sales_by_date_hierarchy(orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Roll up delivered orders, GMV and distinct buyers by day, month, quarter, year and grand total.

    ``orders`` provides the item totals and ``purchases`` the customers, so each branch runs only the join it
    needs. Buyers are counted for all levels in one shuffle, using each customer's set of purchase dates.
    """
    order_filter = has_status(DELIVERED) & col("purchase_date").isNotNull()
    sales = (
        orders.filter(order_filter)
        .groupBy("purchase_date")
        .agg(count("*").alias("orders"), F.sum("gmv").alias("gmv"))
        .select(inline(_date_hierarchy_periods(col("purchase_date"))), "orders", "gmv")
    )
    buyers = (
        purchases.filter(order_filter & col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(collect_set("purchase_date").alias("days"))
        .select(
            inline(array_distinct(flatten(transform("days", _date_hierarchy_periods)))),
            lit(True).alias("buyer"),
        )
    )
    return (
        union_all([sales, buyers])
        .groupBy("level", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            count("buyer").alias("buyers"),
            money_total("gmv").alias("gmv"),
        )
        .withColumn("avg_order_value", safe_divide("gmv", "orders"))
    )


def _date_hierarchy_periods(day: Column) -> Column:
    """Return the five periods containing ``day`` as an array of (``level``, ``period_start``) structs."""
    starts = {
        "day": day,
        **{level: trunc(day, level) for level in ("month", "quarter", "year")},
        "total": lit(None).cast("date"),
    }
    return array(
        *(
            struct(lit(level).alias("level"), start.alias("period_start"))
            for level, start in starts.items()
        )
    )


def daily_sales_peaks(
    orders: DataFrame, baseline_days: int = 28, peak_factor: int = 2
) -> DataFrame:
    """Return delivered revenue per calendar day, flagging peaks against the mean of the prior ``baseline_days``."""
    daily_sales = (
        orders.filter(has_status(DELIVERED) & col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(count("*").alias("orders"), money_total("gmv").alias("revenue"))
    )
    # Both unpartitioned windows process only one row per day. Each sales date is exploded to fill the gap after it.
    gap_end_date = date_sub(
        lead("purchase_date").over(Window.orderBy("purchase_date")), 1
    )
    has_sales = col("sales_date") == col("purchase_date")
    gap_filled = (
        daily_sales.withColumn("until", coalesce(gap_end_date, "purchase_date"))
        .withColumn("sales_date", explode_date_range("purchase_date", "until"))
        .select(
            "sales_date",
            *(
                coalesce_zero(when(has_sales, col(name))).alias(name)
                for name in ("orders", "revenue")
            )
        )
    )
    trailing_window = Window.orderBy("sales_date").rowsBetween(-baseline_days, -1)
    trailing_sum = when(
        count("*").over(trailing_window) == baseline_days,
        F.sum("revenue").over(trailing_window),
    )
    is_peak = col("revenue") * baseline_days > trailing_sum * peak_factor
    return gap_filled.withColumns(
        {
            "baseline": safe_divide(trailing_sum, lit(baseline_days)),
            "is_peak": coalesce(is_peak, lit(False)),
        }
    )
