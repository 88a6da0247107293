"""Exact nearest-site search and total site weight within a radius, without a cross join.

Sites are indexed in a hierarchical grid whose cells store their sites' bounding box and total weight.
Each point traverses the grid from coarsest to finest. A cell entirely inside the radius is counted as
a whole, and a cell is expanded only if it straddles the radius or may contain the nearest site.
Individual sites are compared only in the few remaining leaf cells.
"""

from functools import reduce
from itertools import pairwise, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
)

from marketloom.functions.geo import chord_length, distance_km, unit_vector
from marketloom.functions.numeric import coalesce_zero
from marketloom.sources.scratch import materialize

_AXES = ("x", "y", "z")
# A grid of depth d has 2**d cells per axis, ranging from octants down to cells of about 25 m.
_DEPTHS = (1, 4, 7, 10, 13, 16, 19)
# The grid is refined until no cell contains more sites than this.
_SITES_PER_CELL = 128
# Floating-point tolerance on the unit sphere, about 6 mm. Cells this close to a threshold are always expanded.
_DISTANCE_TOLERANCE = 1e-9


def nearest_and_within(
    points: DataFrame, sites: DataFrame, point_key: str, radius_km: float
) -> DataFrame:
    """Add each point's ``nearest_site``, its ``distance_km`` and the total weight in the radius as ``weight_within``.

    Both inputs must have a non-null ``lat`` and ``lng``, and ``point_key`` must be unique per point.
    Sites also need a ``site`` id and an integer ``weight``. Distance ties are broken by smallest id.
    If there are no sites, ``nearest_site`` and ``distance_km`` are null and ``weight_within`` is 0.
    """
    distinct_sites = sites.groupBy("lat", "lng").agg(
        F.min("site").alias("site"), F.sum("weight").alias("weight")
    )
    site_vectors = materialize(
        distinct_sites.withColumns(unit_vector("lat", "lng")), "sites"
    )

    octants = [
        reduce(_pack_cell_index, corner)
        for corner in product((0, 1), repeat=len(_AXES))
    ]
    frontier = points.select(point_key, "lat", "lng").withColumns(
        {**unit_vector("lat", "lng"), "counted": lit(0), "undecided": lit(True)}
    )
    frontier = frontier.withColumn("parent", explode(lit(octants).cast("array<long>")))
    depths = _choose_grid_depths(site_vectors)
    for parent_depth, depth in pairwise(depths):
        frontier = _expand_frontier(
            frontier,
            _aggregate_cells(site_vectors, parent_depth, depth),
            point_key,
            chord_length(radius_km),
        )

    leaves = site_vectors.select(
        _cell_id(depths[-1]).alias("parent"),
        "site",
        "weight",
        col("lat").alias("site_lat"),
        col("lng").alias("site_lng"),
    )
    candidates = frontier.join(leaves, "parent").withColumn(
        "km", distance_km("lat", "lng", "site_lat", "site_lng")
    )
    uncounted_weight = when(col("undecided") & (col("km") <= radius_km), col("weight"))
    point_stats = candidates.groupBy(point_key).agg(
        min_by("site", struct("km", "site")).alias("nearest_site"),
        F.min("km").alias("distance_km"),
        (F.max("counted") + coalesce_zero(F.sum(uncounted_weight))).alias(
            "weight_within"
        ),
    )
    return points.join(point_stats, point_key, "left").withColumn(
        "weight_within", coalesce_zero("weight_within")
    )


def _pack_cell_index(packed: Column | int, index: Column | int) -> Column | int:
    return packed * 2 ** _DEPTHS[-1] + index


def _cell_id(depth: int) -> Column:
    cells_per_axis = 2**depth
    return reduce(
        _pack_cell_index,
        (
            least(
                floor((col(axis) + 1) * (cells_per_axis / 2)), lit(cells_per_axis - 1)
            )
            for axis in _AXES
        ),
    )


def _choose_grid_depths(sites: DataFrame) -> tuple[int, ...]:
    """Return the depths through the first where no cell exceeds ``_SITES_PER_CELL``, so denser data gets finer grids."""
    cells = sites.select(
        posexplode(array(*map(_cell_id, _DEPTHS))).alias("level", "cell")
    )
    oversized_cells = (
        cells.groupBy("level", "cell").count().filter(col("count") > _SITES_PER_CELL)
    )
    num_oversized_levels = oversized_cells.agg(
        coalesce_zero(F.max("level") + 1)
    ).first()[0]
    return _DEPTHS[: num_oversized_levels + 1]


def _aggregate_cells(sites: DataFrame, parent_depth: int, depth: int) -> DataFrame:
    """Return the non-empty cells at ``depth``, each with its parent and its sites' total weight and bounding box."""
    return sites.groupBy(
        _cell_id(parent_depth).alias("parent"), _cell_id(depth).alias("cell")
    ).agg(
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )


def _expand_frontier(
    frontier: DataFrame, cells: DataFrame, point_key: str, radius: float
) -> DataFrame:
    """Replace each point's frontier cells with their children, pruning those that need no further search.

    ``undecided`` marks a cell that straddles the radius. ``counted`` is the accumulated weight inside it. It is
    repeated on all of a point's rows and survives pruning, since the row leading to the nearest site is always kept.
    """
    axis_offsets = [
        (col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"))
        for axis in _AXES
    ]
    distance_bounds = {
        "closest": _euclidean_norm(
            [greatest(below, above, lit(0.0)) for below, above in axis_offsets]
        ),
        "farthest": _euclidean_norm(
            [least(below, above) for below, above in axis_offsets]
        ),
    }
    is_inside = col("farthest") <= radius - _DISTANCE_TOLERANCE
    is_outside = col("closest") > radius + _DISTANCE_TOLERANCE
    point_window = Window.partitionBy(point_key)
    added_weight = F.sum(when(col("undecided") & is_inside, col("weight"))).over(
        point_window
    )
    state_updates = {
        "parent": col("cell"),
        "counted": col("counted") + coalesce_zero(added_weight),
        "undecided": col("undecided") & ~is_inside & ~is_outside,
        "may_be_nearest": col("closest")
        <= F.min("farthest").over(point_window) + _DISTANCE_TOLERANCE,
    }
    children = (
        frontier.join(cells, "parent")
        .withColumns(distance_bounds)
        .withColumns(state_updates)
    )
    return children.filter(col("undecided") | col("may_be_nearest")).select(
        *frontier.columns
    )


def _euclidean_norm(vector: list[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in vector)))
