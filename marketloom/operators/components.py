"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never increases.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from marketloom.operators.joins import lookup_join
from marketloom.sources.scratch import checkpoint, working_folder
from marketloom.sources.tables import write_table


def connected_components(
    input_edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest reachable node id as its ``component``."""
    edges = input_edges.filter(col(source_col) != col(target_col)).select(
        greatest(source_col, target_col).alias("high"),
        least(source_col, target_col).alias("low"),
    )
    with working_folder(input_edges.sparkSession, "components") as work_dir:
        edges = write_table(edges, work_dir, "links")
        for iteration in count():
            edges = write_table(
                _small_star(_large_star(edges), edges), work_dir, f"pass_{iteration}"
            )
            if _is_star_forest(edges):
                break
        leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
        roots = edges.select(
            col("low").alias("node"), col("low").alias("component")
        ).distinct()
        return checkpoint(leaves.unionByName(roots))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low", salt_by="high").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, keys_from: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, "high", salt_by="low", keys_from=keys_from)
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
