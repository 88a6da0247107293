"""Incrementally load landing files into the raw and warehouse tables, recomputing only the affected rows per batch.

All tables are versioned and share the same batch ids. A batch's files are recorded before any other write and its
completion is recorded last, so an interrupted run replays exactly the same batch. Writes are idempotent: tables that
have already committed the batch skip it.

The batches of a run share one scan of the stored tables: their files are validated together, and the stored rows that
any batch depends on are staged in a working directory. Each batch then reads those plus the rows landed so far.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_distinct, lit, when

from marketloom.functions.numeric import integer_divide
from marketloom.ingest.load import QUARANTINE, validate_records
from marketloom.ingest.records import REJECTED_SCHEMA, rejected, cast_valid_records
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join, prefilter_by_keys
from marketloom.operators.keys import KeyCheck, check_key
from marketloom.operators.ordering import with_running_totals
from marketloom.operators.sizes import materialize_unless_small
from marketloom.session import run_concurrently
from marketloom.sources.schemas import ORDER_COLUMNS, RAW_SCHEMAS
from marketloom.sources.scratch import materialize, working_folder
from marketloom.sources.tables import RawTables, write_table
from marketloom.sources.versioned import KeyedTable, VersionedTable
from marketloom.warehouse import dimensions, facts, semantic
from marketloom.warehouse.build import STAR_SCHEMA

DEFAULT_BATCHES = 3

# Append-only warehouse tables: new raw rows never update their existing rows.
_APPENDED = ("dim_customer", "dim_sellers", "fact_order_items")

_Tables = Mapping[str, DataFrame]


class _BatchDependencies(NamedTuple):
    """Inputs for deriving the order fact and geolocation dimension during a run. Every row has a ``batch``.

    An order appears once per batch that affects it. Other rows carry their arrival batch, or 0 if already stored.
    """

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    spellings: DataFrame


class IncrementalWarehouse:
    """The nine ``raw`` tables and seven warehouse ``tables`` under ``base_dir``, initialized from ``start``."""

    def __init__(self, start: RawTables, base_dir: str):
        self.spark, self._start = start.spark, start
        self.raw = {
            name: VersionedTable(self.spark, f"{base_dir}/raw/{name}", schema)
            for name, schema in RAW_SCHEMAS.items()
        }
        self.tables = {
            name: self._open(name, f"{base_dir}/warehouse/{name}")
            for name in STAR_SCHEMA
        }
        self.quarantine = VersionedTable(
            self.spark, f"{base_dir}/{QUARANTINE}", REJECTED_SCHEMA
        )
        self._begun = VersionedTable(
            self.spark, f"{base_dir}/begun_files", "file_id bigint, batch int"
        )
        self._applied = VersionedTable(
            self.spark, f"{base_dir}/applied_files", "file_id bigint, batch int"
        )

    def add_files(self, landing: DataFrame, batches: int = DEFAULT_BATCHES) -> None:
        """Write the initial tables if needed, then load the unprocessed files in ``file_id`` order."""
        if self._begun.last_batch() is None:
            initial_dfs = {
                self.raw[name]: df for name, df in self._start.exports().items()
            }
            initial_dfs |= {
                self.tables[name]: STAR_SCHEMA[name].derive(self._start)
                for name in STAR_SCHEMA
            }
            run_concurrently(
                self.spark,
                lambda table: table.replace(initial_dfs[table], 0),
                initial_dfs,
            )
        elif self._begun.last_batch() != self._applied.last_batch():
            self._apply(landing, self._begun.read_batch(self._begun.last_batch()))

        new_files = landing.select("file_id").join(
            self._applied.read(), "file_id", "left_anti"
        )
        ranked = with_running_totals(new_files, ["file_id"], {"position": lit(1)})
        batch_size = ceil(col("position_overall") / batches)
        batch_id = (
            (self._begun.last_batch() or 0)
            + 1
            + integer_divide(col("position") - 1, batch_size)
        )
        self._apply(
            landing,
            materialize(
                ranked.select("file_id", batch_id.cast("int").alias("batch")),
                "new_files",
            ),
        )

    def check_keys(self) -> dict[str, KeyCheck]:
        """Count the rows and key violations in each warehouse table, logging any violations."""
        return run_concurrently(
            self.spark,
            lambda name: check_key(
                self.tables[name].read(), STAR_SCHEMA[name].key, name
            ),
            self.tables,
        )

    def order_overview(self) -> DataFrame:
        """Return one row per order with its origin, enriched from the other warehouse tables."""
        dfs = {name: table.read() for name, table in self.tables.items()}
        items = dfs["fact_order_items"]
        fact_orders = dfs["fact_orders"]
        categories = semantic.with_category(items, dfs["dim_products"]).groupBy(
            "order_id"
        )
        known_seller_items = lookup_join(
            items, dfs["dim_sellers"], "seller_id", "left_semi", salt_by="order_id"
        )
        cities = (
            dfs["dim_geolocation"]
            .select("zip_code", "city")
            .toDF("customer_zip", "zip_city")
        )

        versions = self.tables["fact_orders"].stored_versions()
        orders = lookup_join(
            fact_orders, cities, "customer_zip", salt_by="order_id", keys_from=versions
        )
        orders = orders.join(
            self._start.orders.select("order_id", lit("stored").alias("origin")),
            "order_id",
            "left",
        )
        orders = orders.join(
            categories.agg(semantic.primary_category()), "order_id", "left"
        )
        orders = facts.with_totals(orders, dfs["dim_reviews"], {"reviews": count("*")})
        orders = facts.with_totals(
            orders, known_seller_items, {"sellers": count_distinct("seller_id")}
        )
        measures = (
            "total_order_value",
            "items_count",
            "customer_state",
            "category_name",
            "reviews",
            "sellers",
        )
        return orders.fillna({"origin": "landed"}).select(
            "order_id", "origin", *measures, "zip_city"
        )

    def _open(self, name: str, path: str) -> VersionedTable:
        empty_tables = {
            table: df.limit(0) for table, df in self._start.exports().items()
        }
        schema = STAR_SCHEMA[name].derive(self._start.replacing(**empty_tables)).schema
        if name in _APPENDED:
            return VersionedTable(self.spark, path, schema)
        precedence = dimensions.review_precedence() if name == "dim_reviews" else ()
        return KeyedTable(
            self.spark, path, schema, STAR_SCHEMA[name].key[0], precedence
        )

    def _apply(self, landing: DataFrame, files: DataFrame) -> None:
        """Load ``files`` in ``batch`` order. Each batch's file ids must all be greater than the previous batch's."""
        max_file_ids = dict(
            sorted(files.groupBy("batch").agg(F.max("file_id")).collect())
        )
        if not max_file_ids:
            return
        existing = {
            name: table.read(before=min(max_file_ids))
            for name, table in self.raw.items()
        }
        with working_folder(self.spark, "append") as work_dir:
            validated = validate_records(
                landing.join(files, "file_id", "left_semi"),
                list(RAW_SCHEMAS),
                work_dir,
                existing,
            )
            landed = _write_partitioned_by_batch(validated, max_file_ids, work_dir)
            stored = {
                name: df.withColumn("batch", lit(0)) for name, df in existing.items()
            }
            deps = _materialize_batch_dependencies(stored, landed, work_dir)
            for batch_id in max_file_ids:
                self._begun.append(files.filter(col("batch") == batch_id), batch_id)
                self._append_records(landed, batch_id)
                self._update_tables(deps, batch_id)
                self._applied.append(self._begun.read_batch(batch_id), batch_id)

    def _append_records(self, landed: _Tables, batch_id: int) -> None:
        tables = self.raw | {QUARANTINE: self.quarantine}
        batch_dfs = {
            name: landed[name].filter(col("batch") == batch_id).drop("batch")
            for name in tables
        }
        run_concurrently(
            self.spark,
            lambda name: tables[name].append(batch_dfs[name], batch_id),
            tables,
        )

    def _update_tables(self, deps: _BatchDependencies, batch_id: int) -> None:
        new_raw = self._start.replacing(
            **{name: table.read_batch(batch_id) for name, table in self.raw.items()}
        )
        full_raw = self._start.replacing(
            **{name: table.read() for name, table in self.raw.items()}
        )

        def update_table(name: str) -> None:
            if name == "dim_geolocation":
                df = dimensions.geolocation_from_totals(
                    _affected_city_state_totals(deps.spellings, batch_id)
                )
            else:
                df = STAR_SCHEMA[name].derive(
                    _select_affected_raw_rows(name, new_raw, full_raw, deps, batch_id)
                )
            table = self.tables[name]
            (table.upsert if isinstance(table, KeyedTable) else table.append)(
                df, batch_id
            )

        run_concurrently(self.spark, update_table, self.tables)


def _write_partitioned_by_batch(
    validated: _Tables, max_file_ids: Mapping[int, int], work_dir: str
) -> _Tables:
    """Write each raw table's valid rows and the quarantined records to ``work_dir``, partitioned by ``batch``."""
    batch = coalesce(
        *(
            when(col("file_id") <= max_id, batch_id)
            for batch_id, max_id in max_file_ids.items()
        )
    )
    outputs = {
        name: cast_valid_records(df.withColumn("batch", batch), name, "batch")
        for name, df in validated.items()
    }
    outputs[QUARANTINE] = union_all(map(rejected, validated.values())).withColumn(
        "batch", batch
    )
    spark = outputs[QUARANTINE].sparkSession
    return run_concurrently(
        spark,
        lambda name: write_table(outputs[name], work_dir, name, partition_by="batch"),
        outputs,
    )


def _materialize_batch_dependencies(
    stored: _Tables, landed: _Tables, work_dir: str
) -> _BatchDependencies:
    """Find the stored rows related to any of the landed rows and write them to ``work_dir``."""

    def stage_and_union_landed(name: str, matched: DataFrame) -> DataFrame:
        return write_table(matched, work_dir, f"related_{name}").unionByName(
            landed[name].select(matched.columns)
        )

    def get_keys_not_in_landed(references: DataFrame, key: str, name: str) -> DataFrame:
        # Landed keys are accepted only if not already stored. The remaining keys are often few enough to broadcast.
        return materialize_unless_small(
            references.select(key).distinct().join(landed[name], key, "left_anti"),
            "older_keys",
        )

    new_items = get_keys_not_in_landed(
        landed["raw_order_items"], "order_id", "raw_orders"
    ).withColumn("new_items", lit(True))
    new_customers = landed["raw_customers"].select(
        "customer_id", lit(True).alias("new_customer")
    )
    flagged = lookup_join(
        stored["raw_orders"], new_customers, "customer_id", salt_by="order_id"
    )
    flagged = flagged.join(new_items, "order_id", "left").filter(
        col("new_items") | col("new_customer")
    )
    orders = stage_and_union_landed(
        "raw_orders", flagged.select(*ORDER_COLUMNS, "batch")
    )

    customer_keys = get_keys_not_in_landed(orders, "customer_id", "raw_customers")
    customers = stored["raw_customers"].join(customer_keys, "customer_id", "left_semi")
    items = _filter_by_matching_keys(
        stored["raw_order_items"], "order_id", orders, "order_item_id"
    )

    zip_col = "geolocation_zip_code_prefix"
    new_points = landed["raw_geolocation"]
    points = prefilter_by_keys(
        stored["raw_geolocation"],
        materialize_unless_small(new_points.select(zip_col).distinct(), "prefixes"),
        zip_col,
    )
    return _BatchDependencies(
        orders=write_table(
            _affected_orders(orders, landed),
            work_dir,
            "affected_orders",
            partition_by="batch",
        ),
        customers=stage_and_union_landed(
            "raw_customers", customers.drop("customer_unique_id")
        ),
        items=stage_and_union_landed(
            "raw_order_items",
            items.select("order_id", "price", "freight_value", "batch"),
        ),
        spellings=write_table(
            dimensions.city_state_totals(points.unionByName(new_points), "batch"),
            work_dir,
            "spellings",
        ),
    )


def _affected_orders(orders: DataFrame, landed: _Tables) -> DataFrame:
    """Return each order once for its arrival ``batch`` and once per later batch that adds its customer or items."""
    orders = orders.withColumnRenamed("batch", "arrival")
    new_items = landed["raw_order_items"].select("order_id", "batch").distinct()
    new_customers = landed["raw_customers"].select("customer_id", "batch")
    with_new_customers = lookup_join(
        orders, new_customers, "customer_id", "inner", salt_by="order_id"
    )
    updates = (
        orders.join(new_items, "order_id")
        .unionByName(with_new_customers)
        .filter(col("batch") > col("arrival"))
    )
    return landed["raw_orders"].unionByName(updates.drop("arrival")).distinct()


def _affected_city_state_totals(totals: DataFrame, batch_id: int) -> DataFrame:
    """Return the city/state totals through ``batch_id`` for the zip prefixes with new points in that batch."""
    latest = F.max("batch").over(Window.partitionBy("zip_code"))
    return (
        totals.filter(col("batch") <= batch_id)
        .withColumn("latest", latest)
        .filter(col("latest") == batch_id)
    )


def _select_affected_raw_rows(
    name: str,
    new_raw: RawTables,
    full_raw: RawTables,
    deps: _BatchDependencies,
    batch_id: int,
) -> RawTables:
    """Select the raw rows needed to derive the rows that ``new_raw`` inserts or updates in table ``name``."""
    if name == "dim_products":
        translated = _filter_by_matching_keys(
            full_raw.products,
            "product_category_name",
            new_raw.translations,
            "product_id",
        )
        return full_raw.replacing(
            raw_products=new_raw.products.unionByName(translated).distinct()
        )
    if name == "fact_orders":
        orders = deps.orders.filter(col("batch") == batch_id).drop("batch")
        as_of_batch = col("batch") <= batch_id
        return new_raw.replacing(
            raw_orders=orders,
            raw_customers=prefilter_by_keys(
                deps.customers.filter(as_of_batch).drop("batch"), orders, "customer_id"
            ),
            raw_order_items=prefilter_by_keys(
                deps.items.filter(as_of_batch).drop("batch"), orders, "order_id"
            ),
        )
    return new_raw


def _filter_by_matching_keys(
    df: DataFrame, key: str, keys_df: DataFrame, salt_by: str
) -> DataFrame:
    return lookup_join(
        df, keys_df.select(key).distinct(), key, "left_semi", salt_by=salt_by
    )
