"""A top-down forecast of daily orders per state.

Most states have too few orders to estimate their own trend or weekly seasonality reliably.
Both are therefore fitted at marketplace level, and the forecast is allocated by each state's recent share of orders.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, posexplode

from marketloom.functions.numeric import coalesce_zero, safe_divide
from marketloom.functions.temporal import days_between
from marketloom.sources.scratch import checkpoint

FIRST_FORECAST_DAY = date(2018, 9, 1)

_DAYS_PER_WEEK = 7
_HALF_LIFE_WEEKS = 6


def forecast_daily_orders(
    orders: DataFrame,
    start_date: date = FIRST_FORECAST_DAY,
    horizon_days: int = 28,
    half_life_weeks: float = _HALF_LIFE_WEEKS,
    share_half_life_days: int = 60,
) -> DataFrame:
    """Forecast daily orders over ``horizon_days`` for every state with orders before ``start_date``.

    Uses the full history, with weights that decay exponentially according to the given half-lives.
    """
    history = checkpoint(
        orders.filter(
            col("customer_state").isNotNull() & (col("purchase_date") < start_date)
        )
        .groupBy("customer_state", "purchase_date")
        .agg(count("*").alias("orders"))
    )
    forecast_totals = extrapolate(
        _collect_daily_counts_by_week(history, start_date),
        horizon_days,
        half_life_weeks,
    )

    age_days = days_between("purchase_date", lit(start_date))
    weighted_orders = F.sum(col("orders") * F.pow(0.5, age_days / share_half_life_days))
    shares = (
        history.groupBy("customer_state")
        .agg(weighted_orders.alias("recent"))
        .withColumn(
            "share",
            coalesce_zero(safe_divide("recent", history.agg(weighted_orders).scalar())),
        )
    )
    return shares.select(
        "*", posexplode(lit(forecast_totals)).alias("days_ahead", "total")
    ).select(
        "customer_state",
        date_add(lit(start_date), "days_ahead").alias("forecast_date"),
        (col("share") * col("total")).alias("forecast_orders"),
    )


def extrapolate(
    daily_counts: np.ndarray,
    horizon_days: int,
    half_life_weeks: float = _HALF_LIFE_WEEKS,
) -> list[float]:
    """Extrapolate daily counts, given as one row per week, using a linear trend and weekly seasonality.

    Outliers are capped near the baseline for their week and weekday, so a one-off sale doesn't inflate the forecast.
    The trend is floored at half the weighted level, so a downturn doesn't drive the forecast to zero.
    """
    seasonality = np.median(daily_counts, axis=0) + 1
    baseline = (
        np.median(daily_counts / seasonality, axis=1, keepdims=True) * seasonality
    )
    daily_counts = np.minimum(daily_counts, 1.1 * baseline + 3 * np.sqrt(baseline + 1))
    midpoints = (
        np.arange(len(daily_counts)) - len(daily_counts)
    ) * _DAYS_PER_WEEK + _DAYS_PER_WEEK // 2
    weights = 2.0 ** (midpoints / _DAYS_PER_WEEK / half_life_weeks)
    weights /= weights.sum()
    weekday_means = weights @ daily_counts
    centre = weights @ midpoints
    level = weekday_means.mean()
    time_variance = weights @ (midpoints - centre) ** 2
    if not level:
        return [0.0] * horizon_days
    slope = (
        weights @ ((midpoints - centre) * daily_counts.mean(axis=1)) / time_variance
        if time_variance
        else 0.0
    )
    days_ahead = np.arange(horizon_days)
    trend = np.maximum(level + slope * (days_ahead - centre), level / 2)
    return (trend / level * weekday_means[days_ahead % _DAYS_PER_WEEK]).tolist()


def _collect_daily_counts_by_week(history: DataFrame, start_date: date) -> np.ndarray:
    """Return marketplace order counts, one row per week since the first sale. Only daily totals reach the driver."""
    totals = (
        history.groupBy(days_between("purchase_date", lit(start_date)))
        .sum("orders")
        .collect()
    )
    daily_counts = np.zeros(
        (
            math.ceil(
                max((age_days for age_days, _ in totals), default=1) / _DAYS_PER_WEEK
            ),
            _DAYS_PER_WEEK,
        )
    )
    for age_days, order_count in totals:
        daily_counts.flat[-age_days] = order_count
    return daily_counts
