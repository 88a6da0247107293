"""Market basket analysis.

Category reports first aggregate each order to its distinct categories, so basket size is bounded by the
number of categories regardless of item count. Product reports have no such bound and rely on
``marketloom.operators.cooccurrence``.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from marketloom.functions.numeric import coalesce_zero, safe_divide
from marketloom.operators.components import connected_components
from marketloom.operators.cooccurrence import find_spanning_links, find_top_partners
from marketloom.operators.itemsets import frequent_itemsets
from marketloom.operators.joins import lookup_join
from marketloom.sources.scratch import materialize


def category_affinity(categorized_items: DataFrame, top: int = 5) -> DataFrame:
    """Return the category pairs whose items most often co-occur in an order.

    Two items of one category and three of another count as six pairs. Pairs are counted by multiplying
    unit counts rather than self-joining the items.
    """
    baskets = (
        _filter_valid_basket_items(categorized_items)
        .groupBy("order_id", "category_name")
        .agg(count("*").alias("units"))
        .groupBy("order_id")
        .agg(sort_array(collect_list(struct("category_name", "units"))).alias("lines"))
        .filter(size("lines") > 1)
    )
    return (
        baskets.select("lines", posexplode("lines").alias("index", "a"))
        .select(
            "a", explode(F.slice("lines", col("index") + 2, size("lines"))).alias("b")
        )
        .groupBy(
            col("a.category_name").alias("category_a"),
            col("b.category_name").alias("category_b"),
        )
        .agg(F.sum(col("a.units") * col("b.units")).alias("times_bought_together"))
        .orderBy(desc("times_bought_together"), "category_a", "category_b")
        .limit(top)
    )


def category_association_rules(categorized_items: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every ordered pair of categories that co-occur in a basket."""
    baskets, total_baskets = _distinct_baskets(categorized_items)
    pair_counts = (
        baskets.withColumn("antecedent", explode("items"))
        .withColumn("consequent", explode("items"))
        .groupBy("antecedent", "consequent")
        .agg(F.sum("weight").alias("baskets"))
    )
    # A category's highest pair count is with itself, which equals the number of baskets containing it.
    basket_counts = {
        side: F.max("baskets").over(Window.partitionBy(side))
        for side in ("antecedent", "consequent")
    }
    confidence = safe_divide("baskets", basket_counts["antecedent"])
    rules = pair_counts.withColumns(
        {
            "support": safe_divide("baskets", lit(total_baskets)),
            "confidence": confidence,
            "lift": safe_divide(
                confidence, safe_divide(basket_counts["consequent"], lit(total_baskets))
            ),
        }
    )
    return rules.filter(col("antecedent") != col("consequent"))


def category_bundles(
    categorized_items: DataFrame,
    max_size: int = 4,
    min_baskets: int = 2,
    min_support: float = 0.0002,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` categories that meet both ``min_baskets`` and ``min_support``."""
    baskets, total_baskets = _distinct_baskets(categorized_items)
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))
    itemsets = frequent_itemsets(baskets.filter(size("items") > 1), threshold, max_size)
    return itemsets.filter(size("itemset") > 1).select(
        col("itemset").alias("categories"),
        size("itemset").alias("bundle_size"),
        "baskets",
        safe_divide("baskets", lit(total_baskets)).alias("support"),
    )


def _filter_valid_basket_items(categorized_items: DataFrame) -> DataFrame:
    return categorized_items.filter(
        col("order_id").isNotNull() & col("category_name").isNotNull()
    )


def _distinct_baskets(categorized_items: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct category baskets, with their order counts as ``weight``, and the total weight."""
    weighted_baskets = (
        _filter_valid_basket_items(categorized_items)
        .groupBy("order_id")
        .agg(sort_array(collect_set("category_name")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    baskets = materialize(weighted_baskets, "baskets")
    return baskets, baskets.agg(coalesce_zero(F.sum("weight"))).first()[0]


def bought_together(items: DataFrame, top: int = 5) -> DataFrame:
    """Return each product's top co-purchased products, with the share of its orders that contain each one."""
    basket_items = _product_basket_items(items)
    order_counts = basket_items.groupBy("item").agg(
        count_distinct("basket").alias("orders")
    )
    return (
        find_top_partners(basket_items, top)
        .join(order_counts, "item")
        .select(
            col("item").alias("product_id"),
            col("partner").alias("partner_id"),
            "position",
            col("shared").alias("shared_orders"),
            safe_divide("shared", "orders").alias("confidence"),
        )
    )


def product_groups(items: DataFrame, min_shared_orders: int = 2) -> DataFrame:
    """Find connected components of repeatedly co-purchased products. A group's id is its smallest product id."""
    nodes = connected_components(
        find_spanning_links(_product_basket_items(items), min_shared_orders),
        "item",
        "partner",
    )
    sizes = nodes.groupBy("component").agg(count("*").alias("group_size"))
    return lookup_join(nodes, sizes, "component", salt_by="node").select(
        col("node").alias("product_id"),
        col("component").alias("group_id"),
        "group_size",
    )


def _product_basket_items(items: DataFrame) -> DataFrame:
    valid_items = items.filter(
        col("order_id").isNotNull() & col("product_id").isNotNull()
    )
    return valid_items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
