"""Entry points that train a model on the raw tables in ``data_dir`` and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.models import forecast, orders, recommendations, repeat_purchase
from marketloom.models.features import with_basket, with_basket_and_route
from marketloom.warehouse.dimensions import review_scores
from marketloom.warehouse.mart import Mart


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each order since June 2018, using purchase-time features."""
    mart = Mart(spark, data_dir)
    return orders.late_probability(
        with_basket_and_route(mart.orders(customer=True), mart)
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delivery time in days for each order since June 2018, using purchase-time features."""
    mart = Mart(spark, data_dir)
    return orders.predict_delivery_days(
        with_basket_and_route(mart.orders(customer=True), mart)
    )


def detractor_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a one- or two-star review for each order since June 2018."""
    mart = Mart(spark, data_dir)
    reviews = review_scores(mart.raw.reviews, "review_creation_date")
    return orders.detractor_probability(
        with_basket(mart.orders(customer=True), mart), reviews
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a second order within 90 days for each customer acquired since April 2018."""
    mart = Mart(spark, data_dir)
    first_orders = repeat_purchase.get_first_orders(mart.orders(customer=True))
    return repeat_purchase.repeat_probability(with_basket(first_orders, mart))


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per state for the first 28 days of September 2018."""
    return forecast.forecast_daily_orders(Mart(spark, data_dir).orders(customer=True))


def personal_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, based on popularity, category affinity and co-purchases."""
    mart = Mart(spark, data_dir)
    return recommendations.recommend_from_orders(
        mart.orders(customer=True), mart.raw.items, mart.raw.products
    )
