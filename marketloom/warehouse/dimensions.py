"""Dimension tables of the star schema, derived from the raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    dayofmonth,
    lit,
    min_by,
    month,
    quarter,
    to_date,
    try_divide,
    weekday,
    weekofyear,
    year,
)

from marketloom.functions.temporal import explode_date_range, weekday_name
from marketloom.operators.joins import lookup_join
from marketloom.operators.selection import first_per_key, sort_key
from marketloom.sources.schemas import RAW_SCHEMAS

UNKNOWN_CATEGORY = "Unknown"

_COORDINATES = ("lat", "lng")
_CITY_STATE_COLUMNS = ("geolocation_city", "geolocation_state")
_SATURDAY = 5
# Break ties between review versions with the same timestamp using all other columns, in schema order.
_REVIEW_TIE_BREAKS = tuple(RAW_SCHEMAS["raw_order_reviews"].names[1:])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per ``customer_id`` (the key used on orders), with the unique customer ID and address."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, including sellers with no sales."""
    return sellers.select(
        "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"
    )


def dim_products(
    products: DataFrame,
    translations: DataFrame,
    default_category: str = UNKNOWN_CATEGORY,
) -> DataFrame:
    """Return one row per product with its English category, falling back to the local name, then ``default_category``.

    If a category has several translations, the minimum is used so that the join never duplicates a product.
    """
    english_names = translations.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("english")
    )
    return lookup_join(
        products, english_names, "product_category_name", salt_by="product_id"
    ).select(
        "product_id",
        coalesce("english", "product_category_name", lit(default_category)).alias(
            "category_name"
        ),
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return one row per zip prefix with its mean coordinates and most frequent city and state.

    Both come from a single scan: points are aggregated by prefix, city and state, then rolled up by prefix.
    """
    return _aggregate_by_zip_prefix(city_state_totals(geolocation))


def city_state_totals(geolocation: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum and count coordinates by ``zip_code``, city, state and any ``extra_group_cols``."""
    return _coordinate_totals(geolocation, *_CITY_STATE_COLUMNS, *extra_group_cols)


def geolocation_from_totals(totals: DataFrame) -> DataFrame:
    """Build ``dim_geolocation`` from ``city_state_totals`` output, rolling up any extra grouping columns."""
    sum_cols = [
        "points",
        *(f"{axis}_{suffix}" for axis in _COORDINATES for suffix in ("total", "count")),
    ]
    return _aggregate_by_zip_prefix(
        totals.groupBy("zip_code", *_CITY_STATE_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
    )


def _aggregate_by_zip_prefix(totals: DataFrame) -> DataFrame:
    frequency_order = sort_key(-col("points"), "geolocation_city", "geolocation_state")
    return totals.groupBy("zip_code").agg(
        *(
            _mean(F.sum(f"{axis}_total"), F.sum(f"{axis}_count")).alias(f"avg_{axis}")
            for axis in _COORDINATES
        ),
        min_by("geolocation_city", frequency_order).alias("city"),
        min_by("geolocation_state", frequency_order).alias("state"),
    )


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """Return the mean ``lat`` and ``lng`` of each ``zip_code`` that has both, matching ``dim_geolocation``."""
    means = (
        _mean(col(f"{axis}_total"), col(f"{axis}_count")).alias(axis)
        for axis in _COORDINATES
    )
    return _coordinate_totals(geolocation).select("zip_code", *means).dropna()


def _coordinate_totals(geolocation: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum and count coordinates per group. Decimal sums are exact, so the means don't depend on row order."""
    decimal_coordinates = {
        axis: col(f"geolocation_{axis}").cast("decimal(28,15)") for axis in _COORDINATES
    }
    points = geolocation.withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_code"
    ).withColumns(decimal_coordinates)
    return (
        points.filter(col("zip_code").isNotNull())
        .groupBy("zip_code", *extra_group_cols)
        .agg(
            F.count("*").alias("points"),
            *(F.sum(axis).alias(f"{axis}_total") for axis in _COORDINATES),
            *(F.count(axis).alias(f"{axis}_count") for axis in _COORDINATES),
        )
    )


def _mean(total: Column, count: Column) -> Column:
    return try_divide(total, count).cast("double")


def reviewed_at() -> Column:
    """Return a review version's timestamp: its answer time, falling back to its creation date."""
    return coalesce("review_answer_timestamp", "review_creation_date")


def review_precedence(tie_breaks: Sequence[str] = _REVIEW_TIE_BREAKS) -> list[Column]:
    """Return the sort order for review versions, latest first. By default only identical rows tie."""
    return [reviewed_at().desc_nulls_last(), *map(asc_nulls_last, tie_breaks)]


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest version of each review with a non-null ID."""
    return _latest_versions(reviews, _REVIEW_TIE_BREAKS)


def review_scores(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each latest review's ID, order, score, ``extra_cols`` and ``reviewed_at`` without reading comments."""
    detail_cols = ("order_id", "review_score", *extra_cols)
    return _latest_versions(reviews, detail_cols).select(
        "review_id", *detail_cols, reviewed_at().alias("reviewed_at")
    )


def _latest_versions(reviews: DataFrame, tie_breaks: Sequence[str]) -> DataFrame:
    return first_per_key(
        reviews.filter(col("review_id").isNotNull()),
        ["review_id"],
        review_precedence(tie_breaks),
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per calendar day from the first purchase to the last."""
    purchase_date = to_date("order_purchase_timestamp")
    date_range = orders.agg(
        F.min(purchase_date).alias("first_day"), F.max(purchase_date).alias("last_day")
    )
    day = col("calendar_date")
    return date_range.select(
        explode_date_range("first_day", "last_day").alias("calendar_date")
    ).withColumns(
        {
            "year": year(day),
            "quarter": quarter(day),
            "month": month(day),
            "day_of_month": dayofmonth(day),
            "iso_week": weekofyear(day),
            "day_of_week": weekday_name(day),
            "is_weekend": weekday(day) >= _SATURDAY,
        }
    )
