"""Primary key validation. Parquet has no key constraints, so uniqueness is verified after writing."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from marketloom.functions.numeric import coalesce_zero

logger = logging.getLogger(__name__)


class KeyViolationError(ValueError):
    """Raised when a table has duplicate keys or nulls in a key column."""


@dataclass(frozen=True)
class KeyCheck:
    row_count: int
    bad_key_rows: int


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], observation: Observation | None = None
) -> DataFrame:
    """Return one row per invalid key value, with its ``row_count`` and ``problem`` ("null" or "repeated").

    Writing the result populates ``observation`` with the two ``KeyCheck`` metrics.
    """
    counts = _count_rows_per_key(df, key_cols)
    if observation is not None:
        counts = counts.observe(observation, *_key_check_metrics())
    return counts.filter(col("problem").isNotNull())


def check_key(
    df: DataFrame,
    key_cols: Sequence[str],
    table_name: str,
    strict: bool = False,
    list_to: str | None = None,
) -> KeyCheck:
    """Count total rows and rows with an invalid key in one pass. Log violations, or raise if ``strict``.

    If ``list_to`` is set, the same pass writes the violations there as Parquet. The path must not exist yet.
    """
    if list_to is None:
        result = KeyCheck(
            *_count_rows_per_key(df, key_cols).agg(*_key_check_metrics()).first()
        )
    else:
        observation = Observation()
        find_key_violations(df, key_cols, observation).write.parquet(list_to)
        result = KeyCheck(**observation.get)
    if result.bad_key_rows:
        message = f"{table_name}: {result.bad_key_rows} rows have a null or repeated key ({', '.join(key_cols)})"
        if strict:
            raise KeyViolationError(message)
        logger.warning(message)
    return result


def _key_check_metrics() -> list[Column]:
    invalid_row_count = when(col("problem").isNotNull(), col("row_count"))
    return [
        coalesce_zero(F.sum("row_count")).alias("row_count"),
        coalesce_zero(F.sum(invalid_row_count)).alias("bad_key_rows"),
    ]


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    has_null_key = reduce(or_, (col(name).isNull() for name in key_cols))
    counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return counts.withColumn(
        "problem", when(has_null_key, "null").when(col("row_count") > 1, "repeated")
    )
