"""Product reports: sales, freight costs and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from marketloom.functions.numeric import money_sum, coalesce_zero, safe_divide
from marketloom.functions.rules import DELIVERED, has_status
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordering import with_running_totals
from marketloom.sources.scratch import materialize


def performance(
    products: DataFrame, items: DataFrame, orders: DataFrame, latest_reviews: DataFrame
) -> DataFrame:
    """Aggregate delivered sales per product, including unsold ones. Review scores count per order, not per unit."""
    delivered = orders.filter(has_status(DELIVERED)).select("order_id", "purchase_date")
    orders_with_scores = delivered.join(
        latest_reviews.select("order_id", "review_score"), "order_id", "left"
    )
    amount_sums = [F.sum(name).alias(name) for name in ("price", "freight_value")]
    order_lines = items.groupBy("order_id", "product_id").agg(
        count("*").alias("units"), *amount_sums
    )
    sales = (
        lookup_join(
            order_lines,
            orders_with_scores,
            "order_id",
            "inner",
            salt_by="product_id",
            keys_from=items,
        )
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            count("*").alias("orders"),
            money_sum("price").alias("revenue"),
            safe_divide(coalesce_zero(F.sum("freight_value")), F.sum("price")).alias(
                "freight_ratio"
            ),
            F.max("purchase_date").alias("last_sold"),
            avg("review_score").alias("rating"),
        )
    )
    zero_filled = {name: coalesce_zero(name) for name in ("units", "orders", "revenue")}
    product_sales = (
        products.select("product_id", "category_name")
        .join(sales, "product_id", "left")
        .withColumns(zero_filled)
    )
    return _with_category_rank(materialize(product_sales, "product_sales"))


def _with_category_rank(products: DataFrame) -> DataFrame:
    """Rank by revenue using running totals over a histogram, as a category may be too large for a window partition."""
    key_cols = ["category_name", "revenue"]
    running_totals = with_running_totals(
        products.groupBy(key_cols).count(),
        [key_cols[0], desc("revenue")],
        {"seen": col("count")},
    )
    revenue_offsets = materialize(
        running_totals.select(*key_cols, (col("seen") - col("count")).alias("ahead")),
        "revenue_levels",
    )
    category_offsets = revenue_offsets.groupBy("category_name").agg(
        F.min("ahead").alias("of_other_categories")
    )
    rank = (col("ahead") - col("of_other_categories") + 1).alias("category_rank")
    ranks = lookup_join(
        revenue_offsets, category_offsets, "category_name", salt_by="revenue"
    ).select(*key_cols, rank)
    return lookup_join(products, ranks, key_cols, salt_by="product_id").select(
        *products.columns, "category_rank"
    )
