"""Level-wise (Apriori-style) frequent itemset mining with a maximum itemset size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join
from marketloom.operators.sizes import materialize_unless_small


def frequent_itemsets(baskets: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return each ``itemset`` of 1 to ``max_size`` items whose support count, ``baskets``, is at least ``min_baskets``.

    Each input row has sorted, distinct ``items`` and a ``weight``, the number of baskets it
    represents. Only frequent itemsets are extended, so the cost of a large basket scales with its
    frequent itemsets rather than with all its subsets. MLlib's FP-growth has no size limit and
    would enumerate all 2^n subsets of any n-item basket that occurs ``min_baskets`` times.
    """
    candidates = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), col("items").alias("rest"), "weight"
    )
    levels = []
    for _ in range(max_size):
        if levels:
            candidates = lookup_join(
                candidates.filter(size("rest") > 0), levels[-1], "itemset", "left_semi"
            )
        candidates = candidates.select(
            "*", posexplode("rest").alias("index", "item")
        ).select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
            "weight",
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("weight").alias("baskets")
        )
        levels.append(
            materialize_unless_small(
                support_counts.filter(col("baskets") >= min_baskets),
                "frequent_itemsets",
            )
        )
    return union_all(levels)
