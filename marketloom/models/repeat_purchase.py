"""Repeat-purchase propensity model for first-time customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from marketloom.functions.numeric import flag
from marketloom.functions.temporal import days_between
from marketloom.models.features import basket_features
from marketloom.models.training import Features, predict_probability
from marketloom.operators.selection import top_per_key
from marketloom.reports.customers import CUSTOMER_KEY, dated_purchases

LEARN_BEFORE = date(2018, 1, 1)
SCORE_FROM = date(2018, 4, 1)


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return each customer's first order with ``days_to_second``, which is null if there is no second order."""
    first_two_orders = top_per_key(
        dated_purchases(orders), [CUSTOMER_KEY], ["purchase_ts", "order_id"], 2
    )
    gap_days = days_between(F.min("purchase_date"), F.max("purchase_date"))
    return first_two_orders.groupBy(CUSTOMER_KEY).agg(
        *(
            min_by(name, "position").alias(name)
            for name in ("order_id", "purchase_date", "customer_state")
        ),
        when(count("*") > 1, gap_days).alias("days_to_second"),
    )


def repeat_probability(
    first_orders: DataFrame,
    within_days: int = 90,
    learn_before: date = LEARN_BEFORE,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict the probability that each customer acquired since ``score_from`` orders again ``within_days``.

    ``first_orders`` is the result of ``get_first_orders`` with ``with_basket`` applied. The model trains on
    customers acquired before ``learn_before``, whose outcome is known by the time scoring starts.
    """
    if learn_before > score_from:
        raise ValueError(
            "The buyers to score must be newer than the buyers to learn from."
        )
    label = when(
        col("purchase_date") < learn_before, flag(col("days_to_second") <= within_days)
    )
    examples = first_orders.withColumn("label", label).filter(
        label.isNotNull() | (col("purchase_date") >= score_from)
    )
    features = Features(basket_features(), ["category_name", "customer_state"])
    return predict_probability(examples, CUSTOMER_KEY, features).withColumnRenamed(
        "prediction", "repeat_probability"
    )
