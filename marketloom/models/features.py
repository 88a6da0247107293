"""Order features available at purchase time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, signum, struct

from marketloom.functions.geo import distance_km
from marketloom.functions.numeric import as_column
from marketloom.operators.joins import lookup_join
from marketloom.reports.geography import with_coordinates
from marketloom.warehouse.facts import with_item_totals
from marketloom.warehouse.mart import Mart


def log_scale(value: Column | str) -> Column:
    """Apply a signed log1p transform so that outliers don't dominate a linear model."""
    value = as_column(value).cast("double")
    return signum(value) * log1p(F.abs(value))


def basket_features() -> dict[str, Column]:
    """Return log-scaled numeric features derived from the columns added by ``with_basket``."""
    return {
        name: log_scale(name)
        for name in ("total_order_value", "total_freight", "items_count", "weight_g")
    }


def with_basket(orders: DataFrame, mart: Mart) -> DataFrame:
    """Add item totals, total ``weight_g``, and the ``seller_id`` and ``category_name`` of the highest-priced item."""
    products = mart.products.select("product_id", "category_name", "product_weight_g")
    items = lookup_join(mart.raw.items, products, "product_id", salt_by="order_id")
    # Structs compare field by field and nulls sort first, so the max is the highest-priced item.
    max_price_item = F.max(struct("price", "seller_id", "category_name")).alias(
        "dearest"
    )
    total_weight = F.sum("product_weight_g").alias("weight_g")
    orders_with_totals = with_item_totals(orders, items, max_price_item, total_weight)
    return orders_with_totals.select(
        "*", "dearest.seller_id", "dearest.category_name"
    ).drop("dearest")


def with_basket_and_route(orders: DataFrame, mart: Mart) -> DataFrame:
    """Apply ``with_basket`` and add the selected seller's state and ``distance_km`` from the order's ``customer_zip``."""
    destinations = mart.zip_positions.withColumnRenamed("zip_code", "customer_zip")
    baskets = with_basket(
        lookup_join(orders, destinations, "customer_zip", salt_by="order_id"), mart
    )
    sellers = with_coordinates(mart.raw.sellers, mart.zip_positions, "seller")
    baskets_with_sellers = lookup_join(
        baskets, sellers, "seller_id", salt_by="order_id", keys_from=mart.raw.items
    )
    return baskets_with_sellers.withColumn(
        "distance_km", distance_km("seller_lat", "seller_lng", "lat", "lng")
    )
