"""Rebuild the warehouse tables, validate their keys and read them from storage."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.keys import KeyCheck, find_key_violations, check_key
from marketloom.session import run_concurrently
from marketloom.sources import files
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import RawTables, save_table, table_path, write_table
from marketloom.warehouse import dimensions, facts, semantic


@dataclass(frozen=True)
class TableDefinition:
    label: str
    key: tuple[str, ...]
    derive: Callable[[RawTables], DataFrame]


STAR_SCHEMA = {
    "dim_geolocation": TableDefinition(
        "Geolocation",
        ("zip_code",),
        lambda raw: dimensions.dim_geolocation(raw.geolocation),
    ),
    "dim_products": TableDefinition(
        "Products",
        ("product_id",),
        lambda raw: dimensions.dim_products(raw.products, raw.translations),
    ),
    "dim_reviews": TableDefinition(
        "Reviews", ("review_id",), lambda raw: dimensions.dim_reviews(raw.reviews)
    ),
    "dim_customer": TableDefinition(
        "Customers",
        ("customer_id",),
        lambda raw: dimensions.dim_customer(raw.customers),
    ),
    "dim_sellers": TableDefinition(
        "Sellers", ("seller_id",), lambda raw: dimensions.dim_sellers(raw.sellers)
    ),
    "fact_orders": TableDefinition(
        "Fact_Orders",
        ("order_id",),
        lambda raw: facts.fact_orders(raw.orders, raw.customers, raw.items),
    ),
    "fact_order_items": TableDefinition(
        "Fact_Items",
        ("order_id", "order_item_id"),
        lambda raw: facts.fact_order_items(raw.items),
    ),
}

# Built on request; the standard reports don't need these tables.
OPTIONAL_TABLES = {
    "dim_date": TableDefinition(
        "Dates", ("calendar_date",), lambda raw: dimensions.dim_date(raw.orders)
    ),
    "fact_order_financials": TableDefinition(
        "Fact_Financials",
        ("order_id",),
        lambda raw: facts.fact_order_financials(raw.orders, raw.items, raw.payments),
    ),
    "fact_reviews": TableDefinition(
        "Fact_Reviews",
        ("order_id",),
        lambda raw: facts.fact_reviews(
            dimensions.review_scores(raw.reviews), raw.orders
        ),
    ),
}

TABLES = {**STAR_SCHEMA, **OPTIONAL_TABLES}


class Warehouse:
    """The warehouse tables stored in ``folder``.

    If ``schema`` is given, the tables are also registered in the session catalog, and order-grain
    tables are bucketed by order ID so that views and reports don't have to shuffle them. Items and
    reviews aren't bucketed, since one very large order would skew its bucket. Only ``schema`` is
    needed to read a warehouse that is registered in the catalog.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, schema: str | None = None
    ):
        if schema and not re.fullmatch(r"\w+(\.\w+)*", schema):
            raise ValueError(
                f"A schema is named by letters, digits and underscores, not {schema!r}."
            )
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a stored table. Its files are listed once, so all readers see the same snapshot."""
        if name not in self._opened:
            reader = self.spark.read
            path = table_path(self.folder, name)
            self._opened[name] = (
                reader.table(self.sql_name(name))
                if self.schema
                else reader.parquet(path)
            )
        return self._opened[name]

    def sql_name(self, name: str) -> str:
        """Return a SQL identifier that resolves to the table's current files at query time."""
        if self.schema:
            return f"{self.schema}.{name}"
        return "parquet.`{}`".format(
            files.full_path(self.spark, table_path(self.folder, name)).replace(
                "`", "``"
            )
        )

    def stored_tables(self) -> list[str]:
        """Return the names of the tables that have been built."""
        if self.schema:
            return [
                name
                for name in TABLES
                if self.spark.catalog.tableExists(self.sql_name(name))
            ]
        return [
            name
            for name in TABLES
            if files.exists(self.spark, table_path(self.folder, name))
        ]

    def rebuild(
        self,
        raw: RawTables,
        names: Iterable[str] = STAR_SCHEMA,
        strict: bool = False,
        derived: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, KeyCheck]:
        """Rebuild the named tables concurrently and validate their keys after writing.

        Rows with key violations are kept, and their keys are reported in the table ``<name>_bad_keys``.
        With ``strict``, violations fail the build instead.

        ``derived`` maps table names to any DataFrames the caller has already derived from ``raw``.
        """
        if self.folder is None:
            raise ValueError("A warehouse needs a folder to be rebuilt in.")
        return run_concurrently(
            self.spark,
            lambda name: self._rebuild_table(raw, name, strict, derived or {}),
            names,
        )

    def categorized_items(self) -> DataFrame:
        """Return the item fact with categories. A large fact table is sampled for skewed product keys on every call."""
        return semantic.with_category(
            self.table("fact_order_items"), self.table("dim_products")
        )

    def order_metrics(self) -> DataFrame:
        """Return the order metrics view over the stored tables."""
        return semantic.order_metrics(
            self._categorized_orders(), self.table("dim_reviews")
        )

    def order_summary(self, items: DataFrame | None = None) -> DataFrame:
        """Return the order metrics view with one row per order, as used by the reports.

        Pass an existing ``categorized_items`` result as ``items`` to reuse it.
        """
        return semantic.with_review_totals(
            self._categorized_orders(items), self.table("dim_reviews")
        )

    def _rebuild_table(
        self, raw: RawTables, name: str, strict: bool, derived: Mapping[str, DataFrame]
    ) -> KeyCheck:
        definition = TABLES[name]
        df = derived[name] if name in derived else definition.derive(raw)
        stored_df = self._opened[name] = self._write(df, name, definition.key)
        violations_table = f"{name}_bad_keys"
        with working_folder(self.spark, "keys") as work_dir:
            violations_path = table_path(work_dir, violations_table)
            key_check = check_key(
                stored_df, definition.key, name, strict, list_to=violations_path
            )
            # Overwrite a violations table left by an earlier build, even if there are no violations now.
            if key_check.bad_key_rows or files.exists(
                self.spark, table_path(self.folder, violations_table)
            ):
                reader = self.spark.read.schema(
                    find_key_violations(stored_df, definition.key).schema
                )
                write_table(
                    reader.parquet(violations_path), self.folder, violations_table
                )
        return key_check

    def _write(self, df: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
        if self.schema is None:
            return write_table(df, self.folder, name)
        return save_table(
            df,
            self.folder,
            name,
            self.schema,
            bucket_by="order_id" if key == ("order_id",) else None,
        )

    def _categorized_orders(self, items: DataFrame | None = None) -> DataFrame:
        items = self.categorized_items() if items is None else items
        categories = items.groupBy("order_id").agg(semantic.primary_category())
        return semantic.with_analyst_names(self.table("fact_orders")).join(
            categories, "order_id", "left"
        )
