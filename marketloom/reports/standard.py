"""The 14 standard business reports, computed from the persisted warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from marketloom.functions.formatting import format_currency, format_percent
from marketloom.reports import (
    baskets,
    customers,
    delivery,
    payments,
    sales,
    satisfaction,
    sellers,
)
from marketloom.sources.scratch import materialize
from marketloom.sources.tables import RawTables
from marketloom.warehouse.build import Warehouse
from marketloom.warehouse.semantic import with_analyst_names

# Order summary columns used by the standard reports, except the purchase date, which is derived from purchase_ts.
_SUMMARY_COLUMNS = (
    "order_status",
    "purchase_ts",
    "approved_ts",
    "carrier_ts",
    "delivered_ts",
    "customer_state",
    "category_name",
    "gmv",
    "total_freight",
    "actual_lead_time_days",
    "is_late_delivery",
    "view_rows",
    "score_count",
    "score_total",
)


class ReportInputs:
    """Inputs from one warehouse snapshot. Only payments are read from ``raw``, as they have no warehouse table."""

    def __init__(self, warehouse: Warehouse, raw: RawTables):
        self.table = warehouse.table
        self.raw = raw
        self._warehouse = warehouse

    @cached_property
    def orders(self) -> DataFrame:
        """The order summary. Spark prunes any of its joins that a report does not need."""
        return self._warehouse.order_summary(self.categorized_items)

    @cached_property
    def categorized_items(self) -> DataFrame:
        return self._warehouse.categorized_items()

    @property
    def items(self) -> DataFrame:
        return self.table("fact_order_items")

    def share_orders(self) -> None:
        """Materialize the order summary to a scratch table so that multiple reports don't repeat its joins."""
        self.orders = with_analyst_names(
            materialize(self.orders.select(*_SUMMARY_COLUMNS), "order_summary")
        )


@dataclass(frozen=True)
class Report:
    """A report definition: its query, currency and percentage columns, and number of leading key columns."""

    compute: Callable[[ReportInputs], DataFrame]
    money: tuple[str, ...] = ()
    shares: tuple[str, ...] = ()
    key_columns: int = 1

    def for_readers(self, inputs: ReportInputs) -> DataFrame:
        """Compute the report, then format currency and percentage columns. Formatting last keeps sorting numeric."""
        formatted = {name: format_currency(name) for name in self.money} | {
            name: format_percent(name) for name in self.shares
        }
        return self.compute(inputs).withColumns(formatted)

    def as_cells(self, df: DataFrame) -> DataFrame:
        """Unpivot ``df`` to the long format shared by all reports: one row per value, with up to two string keys."""
        null_lit = lit(None)

        def build_cell(name: str, is_string: bool) -> Column:
            return struct(
                lit(name).alias("column_name"),
                (null_lit if is_string else col(name))
                .cast("double")
                .alias("number_value"),
                (col(name) if is_string else null_lit)
                .cast("string")
                .alias("text_value"),
            )

        keys = [*map(col, df.columns[: self.key_columns]), null_lit, null_lit][:2]
        cells = array(
            *(
                build_cell(name, dtype == "string")
                for name, dtype in df.dtypes[self.key_columns :]
            )
        )
        return df.select(
            *(key.cast("string").alias(f"key_{n}") for n, key in enumerate(keys, 1)),
            inline(cells),
        )


BUSINESS_REPORTS = {
    "top_categories_by_revenue": Report(
        lambda data: sales.top_categories(data.orders), money=("total_revenue",)
    ),
    "delivery_by_state": Report(
        lambda data: delivery.delivery_by_state(data.orders), shares=("late_rate",)
    ),
    "monthly_sales_trend": Report(
        lambda data: sales.monthly_sales(data.orders), money=("revenue",)
    ),
    "delivery_speed_vs_review": Report(
        lambda data: satisfaction.speed_vs_review(data.orders)
    ),
    "customer_retention": Report(
        lambda data: customers.retention(
            data.table("fact_orders"), data.table("dim_customer")
        ),
        shares=("share_of_base",),
    ),
    "payment_method_mix": Report(
        lambda data: payments.method_mix(data.raw.payments, data.table("fact_orders")),
        money=("total_volume",),
        shares=("order_share",),
    ),
    "freight_ratio_by_category": Report(lambda data: sales.freight_ratio(data.orders)),
    "seller_concentration": Report(
        lambda data: sellers.revenue_concentration(data.items),
        money=("total_revenue",),
        shares=("share_of_total",),
    ),
    "order_status_counts": Report(
        lambda data: sales.status_counts(data.table("fact_orders"))
    ),
    "global_late_rate": Report(
        lambda data: delivery.global_late_rate(data.orders),
        shares=("late_delivery_rate",),
        key_columns=0,
    ),
    "logistics_breakdown": Report(
        lambda data: delivery.logistics_breakdown(data.orders)
    ),
    "category_affinity": Report(
        lambda data: baskets.category_affinity(data.categorized_items), key_columns=2
    ),
    "seller_matrix": Report(
        lambda data: sellers.performance_matrix(
            data.table("dim_sellers"), data.items, data.table("dim_reviews")
        )
    ),
    "purchase_heatmap": Report(
        lambda data: sales.purchase_heatmap(data.orders), key_columns=2
    ),
}


def standard_report(
    name: str, warehouse: Warehouse, raw: RawTables, inputs: ReportInputs | None = None
) -> DataFrame:
    """Compute the report ``name`` from the warehouse tables. Only the payment mix also reads raw payments.

    Pass the same ``inputs``, built from this warehouse, to multiple calls to reuse intermediate results.
    """
    if name not in BUSINESS_REPORTS:
        raise ValueError(
            f"{name!r} is none of the standard reports: {', '.join(BUSINESS_REPORTS)}."
        )
    return BUSINESS_REPORTS[name].compute(inputs or ReportInputs(warehouse, raw))
