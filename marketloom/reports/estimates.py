"""Sketch-based dashboard metrics. Each sketch has a fixed size, so shuffle size doesn't grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
)

from marketloom.functions.numeric import MONEY
from marketloom.functions.rules import DELIVERED, has_status
from marketloom.functions.temporal import elapsed_seconds, month_label, month_start
from marketloom.reports.customers import CUSTOMER_KEY, dated_purchases
from marketloom.reports.sellers import seller_revenue
from marketloom.session import shuffle_partitions
from marketloom.warehouse.semantic import STAGES

# The rank error of an approximate percentile is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 1000


def buyers_by_state(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct buyers per state for each month, each year and ``all``, typically within 1%.

    HyperLogLog sketches are built per month and merged for the longer periods.
    """
    monthly_sketches = (
        dated_purchases(orders)
        .groupBy("customer_state", month_start("purchase_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(CUSTOMER_KEY, precision_bits).alias("sketch"),
        )
    )
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("customer_state", "period")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def stage_percentiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of approval, packing and transit time, in seconds, for each state's delivered orders."""
    durations = (
        orders.filter(has_status(DELIVERED))
        .select(
            "customer_state",
            *(
                elapsed_seconds(*ts_cols).alias(stage)
                for stage, ts_cols in STAGES.items()
            ),
        )
        .unpivot("customer_state", list(STAGES), "stage", "seconds")
        .filter(col("seconds").isNotNull())
    )
    estimates = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return durations.groupBy("customer_state", "stage").agg(
        count("*").alias("orders"),
        *(
            estimates[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(percentiles)
        ),
    )


def seller_tier_bounds(
    items: DataFrame, num_tiers: int = 10, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the minimum revenue of each seller tier except the lowest, top tier first, without sorting sellers."""
    cents = (col("revenue") * 100).cast("long")
    bounds = percentile_approx(
        cents, [1 - tier / num_tiers for tier in range(1, num_tiers)], accuracy
    )
    return (
        seller_revenue(items)
        .agg(bounds.alias("bounds"), count("revenue").alias("sellers"))
        .select(posexplode("bounds").alias("index", "cents"), "sellers")
        .select(
            (col("index") + 1).alias("decile"),
            (col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("min_revenue"),
            "sellers",
        )
    )


def best_selling_products(items: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the products that account for at least ``1 / inverse_support`` of all units sold.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates, with no false negatives. A
    second pass counts only the candidates, so the full product list is never shuffled.
    """
    units = items.select("product_id").filter(col("product_id").isNotNull())
    # A single task merges all per-partition sketches, so the partition count must not grow with the file count.
    sketch = units.coalesce(shuffle_partitions(items.sparkSession)).freqItems(
        ["product_id"], 1 / (2 * inverse_support)
    )
    candidates = sketch.select(explode("product_id_freqItems").alias("candidate"))
    # Non-candidates are grouped under a null key, so the unpartitioned window sees only the candidates plus one row.
    return (
        units.join(broadcast(candidates), col("product_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("product_id"))
        .agg(count("*").alias("units"))
        .withColumn("total_units", F.sum("units").over(Window.partitionBy()))
        .filter(
            col("product_id").isNotNull()
            & (col("units") * inverse_support >= col("total_units"))
        )
    )
