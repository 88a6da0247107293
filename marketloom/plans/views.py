"""SQL views over a stored warehouse.

The views are defined as SQL text, which Spark resolves on every query, so they return fresh data after a rebuild. A
DataFrame-backed view would pin the file listing and sampled hot keys from when it was created. Detail rows are
pre-aggregated before joins, and adaptive query execution handles any remaining skew.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from marketloom.functions import rules
from marketloom.functions.numeric import MONEY, money_total
from marketloom.operators.frames import union_all
from marketloom.warehouse.build import TABLES, Warehouse
from marketloom.warehouse.semantic import (
    CUSTOMER_360_VIEW,
    ORDER_METRICS_VIEW,
    SELLER_SCORECARD_VIEW,
)

_ORDER_METRICS = """
WITH categories AS (
    SELECT order_id, min_by(
        category_name, struct(price IS NULL, -price, order_item_id IS NULL, order_item_id, product_id)
    ) AS category_name
    FROM {fact_order_items} JOIN {dim_products} USING (product_id)
    GROUP BY order_id
)
SELECT
    order_id, customer_id, order_status,
    to_date(order_purchase_timestamp) AS purchase_date,
    order_purchase_timestamp AS purchase_ts,
    order_approved_at AS approved_ts,
    order_delivered_carrier_date AS carrier_ts,
    order_delivered_customer_date AS delivered_ts,
    order_estimated_delivery_date AS estimated_ts,
    customer_city, customer_state, category_name, total_order_value AS gmv, total_freight, items_count,
    actual_lead_time_days, delivery_gap_days, is_late_delivery, review_score,
    CASE WHEN review_score >= {promoter} THEN 'Promoter' WHEN review_score <= {detractor} THEN 'Detractor'
        ELSE 'Passive' END AS nps_bucket
FROM {fact_orders} LEFT JOIN categories USING (order_id) LEFT JOIN {dim_reviews} USING (order_id)
"""

_SCORES = """
WITH scores AS (
    SELECT order_id, sum(review_score) AS score_total, count(review_score) AS score_count
    FROM {dim_reviews}
    GROUP BY order_id
)"""

_SELLER_SCORECARD = """,
shipments AS (
    SELECT order_id, seller_id, count(*) AS units, sum(price) AS price FROM {fact_order_items} GROUP BY ALL
),
performance AS (
    SELECT
        seller_id, count(order_id) AS orders, sum(price) AS revenue,
        avg(is_late_delivery) FILTER (WHERE is_delivered = 1) AS late_rate,
        try_divide(sum(units * score_total), sum(units * score_count)) AS rating
    FROM shipments LEFT JOIN scores USING (order_id) LEFT JOIN {fact_orders} USING (order_id)
    GROUP BY seller_id
)
SELECT
    seller_id, seller_state, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS {money}) AS revenue,
    late_rate, rating,
    CASE WHEN orders > {orders_above} AND rating < {risk_below} THEN 'RISK'
        WHEN orders > {orders_above} AND rating > {star_above} THEN 'STAR' ELSE 'Normal' END AS seller_segment
FROM {dim_sellers} LEFT JOIN performance USING (seller_id)
"""

_CUSTOMER_360 = """,
persons AS (
    SELECT
        customer_unique_id, count(*) AS orders, CAST(sum(total_order_value) AS {money}) AS gmv,
        min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
        min_by(fact.customer_state, struct(
            order_purchase_timestamp IS NULL, TIMESTAMP_NTZ '1970-01-01 00:00:00' - order_purchase_timestamp, order_id
        )) AS last_state,
        try_divide(sum(score_total), sum(score_count)) AS avg_review_score
    FROM {fact_orders} fact LEFT JOIN scores USING (order_id) JOIN {dim_customer} USING (customer_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT
    customer_unique_id, orders, gmv, first_purchase, last_purchase,
    datediff((SELECT to_date(max(order_purchase_timestamp)) FROM {fact_orders}), to_date(last_purchase))
        AS recency_days,
    last_state, avg_review_score
FROM persons
"""

_VIEWS = {
    ORDER_METRICS_VIEW: _ORDER_METRICS,
    SELLER_SCORECARD_VIEW: _SCORES + _SELLER_SCORECARD,
    CUSTOMER_360_VIEW: _SCORES + _CUSTOMER_360,
}

# Maps each view to (name of the query that returns its rows, monetary column, primary measure).
_SUMMARIES = {
    ORDER_METRICS_VIEW: ("order_metrics_view", "gmv", "is_late_delivery"),
    SELLER_SCORECARD_VIEW: ("seller_scorecard", "revenue", "late_rate"),
    CUSTOMER_360_VIEW: ("customer_360", "gmv", "avg_review_score"),
}


def define_views(warehouse: Warehouse) -> None:
    """Register the three analyst views and every stored table as temporary views with unqualified names.

    If the warehouse has a schema, the analyst views are also persisted there for all sessions that share the catalog.
    """
    spark = warehouse.spark
    tables = {name: warehouse.sql_name(name) for name in TABLES}
    constants = asdict(rules.SellerSegments())
    constants |= {
        "promoter": rules.MIN_PROMOTER_SCORE,
        "detractor": rules.MAX_DETRACTOR_SCORE,
        "money": MONEY,
    }
    statements = {
        name: f"SELECT * FROM {tables[name]}" for name in warehouse.stored_tables()
    }
    for name, template in _VIEWS.items():
        statements[name] = template.format(**tables, **constants)
        if warehouse.schema:
            spark.sql(
                f"CREATE OR REPLACE VIEW {warehouse.sql_name(name)} AS {statements[name]}"
            )
            statements[name] = f"SELECT * FROM {warehouse.sql_name(name)}"
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")


def summarize_views(warehouse: Warehouse) -> DataFrame:
    """Query each view in the warehouse schema by name and return its row count, monetary total and mean measure."""
    return union_all(
        warehouse.spark.table(warehouse.sql_name(view)).agg(
            lit(query_name).alias("view_name"),
            count("*").alias("row_count"),
            money_total(amount_col).alias("total_value"),
            avg(measure_col).alias("mean_measure"),
        )
        for view, (query_name, amount_col, measure_col) in _SUMMARIES.items()
    )
