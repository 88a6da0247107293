"""Geospatial reports on customers and sellers. ``zip_coords`` holds the ``lat`` and ``lng`` of each ``zip_code``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, when

from marketloom.functions.geo import distance_km
from marketloom.functions.rules import DELIVERED, has_status
from marketloom.functions.text import normalize_name
from marketloom.operators.clustering import cluster_positions
from marketloom.operators.joins import lookup_join
from marketloom.operators.proximity import nearest_and_within
from marketloom.operators.sizes import (
    materialize_unless_small,
    broadcast_if_source_small,
)


def with_coordinates(df: DataFrame, zip_coords: DataFrame, entity: str) -> DataFrame:
    """Add ``<entity>_lat`` and ``<entity>_lng`` to customers or sellers, null if the zip prefix has no coordinates."""
    zip_col = f"{entity}_zip_code_prefix"
    entity_coords = zip_coords.withColumnsRenamed(
        {"zip_code": zip_col, "lat": f"{entity}_lat", "lng": f"{entity}_lng"}
    )
    return broadcast_if_source_small(
        lookup_join(df, entity_coords, zip_col, salt_by=f"{entity}_id"), df
    )


def geocode_customers(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up each customer's coordinates in the location dimension and compare their city with the zip prefix's.

    ``city_match`` is exact, variant (only case, accents or surrounding spaces differ), different or unknown.
    """
    zip_lookup = locations.select(
        col("zip_code").alias("customer_zip_code_prefix"),
        col("avg_lat").alias("lat"),
        col("avg_lng").alias("lng"),
        col("city").alias("zip_city"),
        normalize_name("city").alias("plain_city"),
    )
    customer_city = col("customer_city")
    zip_city = col("zip_city")
    city_match = (
        when(customer_city.isNull() | zip_city.isNull(), "unknown")
        .when(customer_city == zip_city, "exact")
        .when(normalize_name(customer_city) == col("plain_city"), "variant")
        .otherwise("different")
    )
    geocoded = lookup_join(
        customers,
        materialize_unless_small(zip_lookup, "zip_places"),
        "customer_zip_code_prefix",
        salt_by="customer_id",
    )
    return geocoded.select(
        "customer_id", "lat", "lng", "zip_city", city_match.alias("city_match")
    )


def distance_bands(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    zip_coords: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Aggregate freight, lead time and late rate of delivered items by shipping distance band (null if unknown)."""
    delivered = orders.filter(has_status(DELIVERED))
    destinations = lookup_join(
        delivered,
        with_coordinates(customers, zip_coords, "customer"),
        "customer_id",
        salt_by="order_id",
    )
    seller_items = lookup_join(
        items,
        with_coordinates(sellers, zip_coords, "seller"),
        "seller_id",
        salt_by="order_id",
    )
    return (
        lookup_join(
            seller_items,
            destinations,
            "order_id",
            "inner",
            salt_by="freight_value",
            keys_from=items,
        )
        .withColumn(
            "km",
            distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .groupBy((floor(col("km") / band_km) * band_km).cast("int").alias("band_km"))
        .agg(
            count("*").alias("item_rows"),
            avg("km").alias("avg_km"),
            avg(col("freight_value").cast("double")).alias("avg_freight"),
            avg("actual_lead_time_days").alias("avg_lead_days"),
            avg("is_late_delivery").alias("late_rate"),
        )
    )


def seller_coverage(
    customers: DataFrame,
    sellers: DataFrame,
    zip_coords: DataFrame,
    radius_km: int = 100,
) -> DataFrame:
    """For each geocoded customer zip prefix, find the nearest seller prefix and count sellers within ``radius_km``."""
    demand = _count_per_location(
        customers, "customer_zip_code_prefix", zip_coords, "customers"
    )
    supply = _count_per_location(
        sellers, "seller_zip_code_prefix", zip_coords, "weight"
    )
    return nearest_and_within(
        demand, supply.withColumnRenamed("zip_code", "site"), "zip_code", radius_km
    ).select(
        "zip_code",
        "customers",
        col("nearest_site").alias("nearest_seller_zip"),
        "distance_km",
        col("weight_within").alias(f"sellers_within_{radius_km}km"),
    )


def hub_sites(
    orders: DataFrame,
    zip_coords: DataFrame,
    num_hubs: int = 8,
    tolerance_degrees: float = 0.01,
    seed: int = 7,
) -> DataFrame:
    """Cluster geocoded zip prefixes that have orders, weighted by order count, and assign each to its nearest hub."""
    demand = _count_per_location(orders, "customer_zip", zip_coords, "orders")
    return cluster_positions(
        demand, "orders", num_hubs, tolerance_degrees, seed
    ).select(
        "zip_code",
        "orders",
        col("cluster").alias("hub_no"),
        col("centre_lat").alias("hub_lat"),
        col("centre_lng").alias("hub_lng"),
    )


def _count_per_location(
    df: DataFrame, zip_col: str, zip_coords: DataFrame, count_col: str
) -> DataFrame:
    return (
        df.groupBy(col(zip_col).alias("zip_code"))
        .agg(count("*").alias(count_col))
        .join(zip_coords, "zip_code")
    )
