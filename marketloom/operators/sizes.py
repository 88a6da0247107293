"""Size checks. Any DataFrame that grows with the input must pass one of these before it is broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketloom.sources.scratch import materialize

# Below this input size per core, a shuffle is cheaper than leaving cores idle on few or unsplittable files.
_SPREAD_BYTES_PER_CORE = 64 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def materialize_unless_small(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` unless it is already known to be broadcastable.

    Spark estimates an aggregate to be as large as its input. Materializing gives it accurate size
    statistics, so a small result can be broadcast, which avoids shuffling the other side of a join.
    """
    return rows if is_broadcastable(rows) else materialize(rows, name)


def broadcast_if_source_small(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``source``, which has a similarly sized row for each, is broadcastable.

    Spark estimates a join's size as the product of its inputs, even for a simple name lookup.
    """
    return broadcast(rows) if is_broadcastable(source) else rows


def ensure_parallelism(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input so a CPU-intensive step uses all cores. Large inputs already do without a shuffle."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(unique_key)
        if estimated_bytes(rows) < num_cores * _SPREAD_BYTES_PER_CORE
        else rows
    )
