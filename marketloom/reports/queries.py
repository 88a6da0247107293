"""Entry points that each run one report directly from the raw tables in ``data_dir``.

The 14 standard reports can instead read from a built warehouse, given its ``warehouse_dir`` or ``schema``.
Jobs that write output take an ``output_dir``, which defaults to a new directory in the shared scratch space.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketloom.reports import (
    baskets,
    customers,
    delivery,
    estimates,
    geography,
    payments,
    products,
    sales,
    satisfaction,
    sellers,
)
from marketloom.reports.standard import standard_report
from marketloom.sources.csv_files import export_csv
from marketloom.sources.scratch import checkpoint, new_scratch_path
from marketloom.sources.tables import RawTables, write_table
from marketloom.warehouse.build import Warehouse
from marketloom.warehouse.dimensions import dim_geolocation
from marketloom.warehouse.facts import fact_reviews
from marketloom.warehouse.mart import Mart
from marketloom.warehouse.semantic import (
    CUSTOMER_360_VIEW,
    SELLER_SCORECARD_VIEW,
    define_view,
)


def _also_from_warehouse(
    from_raw_tables: Callable[[SparkSession, str], DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a standard report to read from a stored warehouse when ``warehouse_dir`` or ``schema`` is given."""

    def query(
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        schema: str | None = None,
    ) -> DataFrame:
        if warehouse_dir or schema:
            return standard_report(
                query.__name__,
                Warehouse(spark, warehouse_dir, schema),
                RawTables(spark, data_dir),
            )
        return from_raw_tables(spark, data_dir)

    # Avoid ``functools.wraps``: it would hide the wrapper's extra parameters from the CLI, which reads the signature.
    query.__name__ = query.__qualname__ = from_raw_tables.__name__
    query.__doc__ = from_raw_tables.__doc__
    return query


def _write_report_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return write_table(
        df, output_dir or new_scratch_path(df.sparkSession, "reports"), name
    )


def _build_seller_scorecard(mart: Mart) -> DataFrame:
    return sellers.scorecard(
        mart.raw.sellers, mart.raw.items, mart.orders(), mart.review_scores
    )


@_also_from_warehouse
def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by delivered revenue, with order counts and ratings."""
    return sales.top_categories(
        Mart(spark, data_dir).orders(category=True, scores=True)
    )


@_also_from_warehouse
def freight_ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten large categories with the highest freight-to-price ratio."""
    return sales.freight_ratio(
        Mart(spark, data_dir).orders(category=True, view_rows=True)
    )


def category_rank_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by delivered revenue within each state."""
    return sales.category_rank_by_state(
        Mart(spark, data_dir).orders(customer=True, category=True)
    )


def category_revenue_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and freight per category, splitting multi-category orders by item."""
    mart = Mart(spark, data_dir)
    return sales.category_revenue_by_item(mart.orders(), mart.raw.items, mart.products)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's delivered sales, freight, rating and category rank, for assortment planning."""
    mart = Mart(spark, data_dir, order_grain=True)
    return products.performance(
        mart.products, mart.raw.items, mart.orders(), mart.review_scores
    )


@_also_from_warehouse
def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status."""
    return sales.status_counts(RawTables(spark, data_dir).orders)


@_also_from_warehouse
def purchase_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by weekday and hour."""
    return sales.purchase_heatmap(Mart(spark, data_dir).orders(view_rows=True))


@_also_from_warehouse
def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue from January 2017 onward, latest month first."""
    return sales.monthly_sales(Mart(spark, data_dir).orders(items=True, view_rows=True))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each month's delivered revenue to that of the previous month and the first month."""
    return sales.revenue_growth(
        Mart(spark, data_dir).orders(items=True, view_rows=True)
    )


def sales_by_date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by day, month, quarter and year, with a grand total."""
    mart = Mart(spark, data_dir)
    return sales.sales_by_date_hierarchy(
        mart.orders(items=True), mart.orders(customer=True)
    )


def daily_sales_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and flag days that exceed twice the mean of the preceding four weeks."""
    return sales.daily_sales_peaks(Mart(spark, data_dir).orders(items=True))


@_also_from_warehouse
def global_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of deliveries that arrived later than estimated."""
    return delivery.global_late_rate(Mart(spark, data_dir).orders(view_rows=True))


@_also_from_warehouse
def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five states with the highest late delivery rate, excluding low-volume states."""
    return delivery.delivery_by_state(
        Mart(spark, data_dir).orders(customer=True, view_rows=True)
    )


@_also_from_warehouse
def logistics_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean approval, packing and transit days for the five states with the slowest transit."""
    return delivery.logistics_breakdown(
        Mart(spark, data_dir).orders(customer=True, view_rows=True)
    )


def delivery_promise_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's p50, p90 and p95 delivery days with the mean promised days."""
    return delivery.delivery_time_vs_estimate(
        Mart(spark, data_dir).orders(customer=True)
    )


def delivery_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, freight, lead time and late rate per lane (seller state to customer state)."""
    mart = Mart(spark, data_dir)
    return delivery.delivery_lanes(
        mart.orders(customer=True), mart.raw.items, mart.raw.sellers
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per state and day."""
    mart = Mart(spark, data_dir)
    return delivery.open_order_backlog(
        mart.orders(customer=True), mart.latest_purchase_date
    )


@_also_from_warehouse
def delivery_speed_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores across four delivery speed bands."""
    return satisfaction.speed_vs_review(Mart(spark, data_dir).orders(scores=True))


def nps_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net promoter score per state and purchase month."""
    mart = Mart(spark, data_dir)
    return satisfaction.nps_by_state_month(
        mart.orders(customer=True), mart.review_scores
    )


def speed_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between delivery days and review score per state."""
    return satisfaction.speed_review_correlation(
        Mart(spark, data_dir).orders(customer=True, scores=True)
    )


@_also_from_warehouse
def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of one-time and repeat buyers."""
    raw = RawTables(spark, data_dir)
    return customers.retention(raw.orders, raw.customers)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define ``vw_customer_360``, a per-customer summary for customer support."""
    mart = Mart(spark, data_dir)
    orders = mart.orders(customer=True, items=True, scores=True)
    return define_view(
        customers.customer_360(orders, mart.latest_purchase_date), CUSTOMER_360_VIEW
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(Mart(spark, data_dir).orders(customer=True))


def churn_by_first_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and spend by the first order's delivery outcome, NPS bucket and seller risk."""
    mart = Mart(spark, data_dir)
    orders = mart.orders(customer=True, items=True)
    reviews = fact_reviews(mart.review_scores, mart.raw.orders)
    return customers.churn_by_first_experience(
        orders, reviews, mart.raw.items, _build_seller_scorecard(mart)
    )


def win_back_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the win-back campaign list of customers whose only order was delivered."""
    mart = Mart(spark, data_dir)
    campaign = customers.win_back_customers(
        mart.orders(customer=True, category=True), mart.latest_purchase_date
    )
    return _write_report_table(campaign, output_dir, "win_back_customers")


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Mart(spark, data_dir).orders(customer=True, items=True))


def days_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each order and the same customer's next order."""
    return customers.days_to_next_order(Mart(spark, data_dir).orders(customer=True))


def customer_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's address history as an SCD Type 2 table."""
    history = customers.address_history(Mart(spark, data_dir).orders(customer=True))
    return _write_report_table(history, output_dir, "customer_address_history")


@_also_from_warehouse
def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue distribution across seller deciles."""
    return sellers.revenue_concentration(RawTables(spark, data_dir).items)


def seller_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with their cumulative revenue share."""
    return sellers.revenue_ranking(RawTables(spark, data_dir).items)


@_also_from_warehouse
def seller_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 sellers by volume, flagging risk and star sellers by rating."""
    mart = Mart(spark, data_dir)
    return sellers.performance_matrix(
        mart.raw.sellers, mart.raw.items, mart.review_scores
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define ``vw_seller_scorecard``, a per-seller summary for account managers."""
    return define_view(
        _build_seller_scorecard(Mart(spark, data_dir)), SELLER_SCORECARD_VIEW
    )


def seller_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by seller segment (risk, star and normal)."""
    return sellers.segment_revenue(_build_seller_scorecard(Mart(spark, data_dir)))


def seller_dispatch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed shipping deadlines per seller, with the delay in hours."""
    mart = Mart(spark, data_dir)
    return sellers.dispatch_delays(mart.raw.items, mart.orders())


@_also_from_warehouse
def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment volume and order share per payment method."""
    raw = RawTables(spark, data_dir)
    return payments.method_mix(raw.payments, raw.orders)


def formatted_payment_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly payment mix as CSV, with formatted dollar amounts and percentages."""
    mart = Mart(spark, data_dir)
    report = checkpoint(
        payments.monthly_method_mix_text(mart.raw.payments, mart.orders())
    )
    export_csv(
        report,
        output_dir or new_scratch_path(spark, "reports"),
        "formatted_payment_report",
    )
    return report


def payment_method_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval times and cancellation rates per payment method."""
    mart = Mart(spark, data_dir)
    return payments.method_friction(mart.raw.payments, mart.orders())


def revenue_leakage_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV and amount paid for each order status other than delivered."""
    mart = Mart(spark, data_dir)
    return payments.revenue_leakage(mart.orders(items=True), mart.raw.payments)


@_also_from_warehouse
def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five category pairs that most often co-occur in an order."""
    return baskets.category_affinity(Mart(spark, data_dir).categorized_items)


def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules between pairs of categories, with their lift."""
    return baskets.category_association_rules(Mart(spark, data_dir).categorized_items)


def frequent_category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four categories as bundle candidates."""
    return baskets.category_bundles(Mart(spark, data_dir).categorized_items)


def frequently_bought_together(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's top five co-purchased products, for product page recommendations."""
    return _write_report_table(
        baskets.bought_together(RawTables(spark, data_dir).items),
        output_dir,
        "frequently_bought_together",
    )


def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected by repeated co-purchases."""
    return baskets.product_groups(RawTables(spark, data_dir).items)


def geocode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer's coordinates and check whether their city matches their zip prefix."""
    raw = RawTables(spark, data_dir)
    return geography.geocode_customers(raw.customers, dim_geolocation(raw.geolocation))


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight, lead time and late rate by seller-to-customer distance in 250 km bands."""
    mart = Mart(spark, data_dir)
    raw = mart.raw
    return geography.distance_bands(
        mart.orders(), raw.items, raw.customers, raw.sellers, mart.zip_positions
    )


def seller_coverage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer zip prefix's distance to the nearest seller and its seller count within 100 km."""
    mart = Mart(spark, data_dir)
    return geography.seller_coverage(
        mart.raw.customers, mart.raw.sellers, mart.zip_positions
    )


def fulfillment_hub_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select eight distribution hub sites and assign zip prefixes to the nearest one."""
    mart = Mart(spark, data_dir)
    return geography.hub_sites(mart.orders(customer=True), mart.zip_positions)


def approx_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's distinct buyers per month, per year and overall."""
    return estimates.buyers_by_state(Mart(spark, data_dir).orders(customer=True))


def approx_stage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each delivery stage per state."""
    return estimates.stage_percentiles(Mart(spark, data_dir).orders(customer=True))


def approx_seller_tier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue thresholds between seller deciles."""
    return estimates.seller_tier_bounds(RawTables(spark, data_dir).items)


def approx_best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.2% of all units sold, using a frequent-items sketch."""
    return estimates.best_selling_products(RawTables(spark, data_dir).items)
