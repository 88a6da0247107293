"""Top-N selection per group. Each map task applies the group limit before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct

from marketloom.functions.numeric import as_column

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    top: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``top`` rows per key by ``order_by``, with a 1-based row number in ``position_col``.

    Spark rewrites the filter as a window group limit on both sides of the shuffle, so the window
    receives at most ``top`` rows per key from each map task, regardless of skew.
    """
    ranked = df.withColumn(
        position_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(position_col) <= top)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def sort_key(*cols: Column | str) -> Column:
    """Build a composite sort key that orders by ``cols``, each ascending with nulls last.

    This lets ``min_by`` select a row by multiple criteria alongside other aggregates of the same group.
    Negate a numeric column to sort it descending.
    """
    fields = [field for col in map(as_column, cols) for field in (col.isNull(), col)]
    return struct(*(field.alias(f"part_{index}") for index, field in enumerate(fields)))
