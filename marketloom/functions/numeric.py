"""Monetary totals, ratios and means, with consistent handling of nulls and division by zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

MONEY = "decimal(20,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return coalesce_zero(money_sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding. Return null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share_of_total(amount: str) -> Column:
    """Return each row's share of the column total. Uses a single partition, so only suitable for small results."""
    return safe_divide(amount, F.sum(amount).over(Window.partitionBy()))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, truncating toward zero. Return null if the denominator is 0 or null."""
    return when(denominator != 0, call_function("div", numerator, denominator))


def truncated_divide(numerator: Column, denominator: int, decimals: int) -> Column:
    """Divide an integer by ``denominator`` and truncate to ``decimals`` places: 505 / 24 gives 21.041666."""
    scale = 10**decimals
    scaled = integer_divide(numerator.cast("long") * scale, lit(denominator))
    return (scaled.cast("decimal(20,0)") / scale).cast(f"decimal(18,{decimals})")


def integer_mean(total: Column, count: Column, exact: bool = False) -> Column:
    """Return the mean of ``count`` integers that sum to ``total``, truncated to an integer unless ``exact``."""
    return (
        safe_divide(total, count) if exact else integer_divide(total, count).cast("int")
    )


def weighted_mean(
    value: Column | str, weight: Column | str, exact: bool = True
) -> Column:
    """Aggregate function: return the mean of the non-null values, weighted by ``weight``.

    If ``exact`` is False, the values must be integers and the mean is truncated to an integer.
    """
    value = as_column(value)
    weight = as_column(weight)
    return integer_mean(
        F.sum(value * weight), F.sum(when(value.isNotNull(), weight)), exact
    )
