"""Incremental upserts from the order change feed (CDC).

Each update is a full order record. An order's current version is the update with the latest
``changed_at``, with ties broken by highest ``update_id``; any update supersedes the initial export.
The stored tables use the same precedence, so late, duplicate and replayed updates need no special
handling. Each table has a log of applied update IDs, so later runs process exactly the unapplied
updates, regardless of their timestamps.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from marketloom.functions.numeric import flag
from marketloom.operators.joins import lookup_join, prefilter_by_keys
from marketloom.operators.selection import first_per_key
from marketloom.operators.sizes import materialize_unless_small
from marketloom.sources.schemas import ORDER_COLUMNS, ORDER_UPDATES_SCHEMA
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import write_table
from marketloom.sources.versioned import KeyedTable, VersionedTable
from marketloom.warehouse.facts import fact_orders, build_order_facts_for_batch

DEFAULT_BATCHES = 3


def update_precedence() -> list[Column]:
    """Return sort expressions that rank an order's current version first and its initial export last."""
    return [desc_nulls_last("changed_at"), desc("update_id")]


def current_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order in ``updates``."""
    return first_per_key(updates, ["order_id"], update_precedence())


def merge_orders(
    orders: DataFrame, updates: DataFrame, path: str, num_batches: int = DEFAULT_BATCHES
) -> KeyedTable:
    """Upsert pending updates into the order table at ``path``, initializing it from ``orders`` if it is new."""
    table = _open_or_create_table(_with_null_version_columns(orders), path)
    _apply_pending(table, updates, num_batches, lambda df: df)
    return table


def refresh_order_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    updates: DataFrame,
    path: str,
    num_batches: int = DEFAULT_BATCHES,
) -> KeyedTable:
    """Incrementally refresh the order fact table at ``path``, computing rows for changed orders only.

    The ``origin`` column records whether an order is untouched, updated, or inserted by the feed.
    """

    def build_fact_rows(changed_orders: DataFrame) -> DataFrame:
        changed_orders = materialize_unless_small(changed_orders, "changed_orders")
        existing_orders = prefilter_by_keys(orders, changed_orders, "order_id").select(
            "order_id", lit("updated").alias("origin")
        )
        fact_df = build_order_facts_for_batch(changed_orders, customers, items)
        return fact_df.join(existing_orders, "order_id", "left").fillna(
            {"origin": "inserted"}
        )

    initial_df = fact_orders(
        _with_null_version_columns(orders), customers, items
    ).withColumn("origin", lit("untouched"))
    table = _open_or_create_table(initial_df, path)
    _apply_pending(table, updates, num_batches, build_fact_rows)
    return table


def _with_null_version_columns(orders: DataFrame) -> DataFrame:
    version_fields = (
        field for field in ORDER_UPDATES_SCHEMA if field.name not in ORDER_COLUMNS
    )
    return orders.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in version_fields}
    )


def _open_or_create_table(initial_df: DataFrame, path: str) -> KeyedTable:
    table = KeyedTable(
        initial_df.sparkSession,
        path,
        initial_df.schema,
        "order_id",
        update_precedence(),
    )
    table.replace(initial_df, 0)
    return table


def _apply_pending(
    table: KeyedTable,
    updates: DataFrame,
    num_batches: int,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert updates not yet logged as applied, batched into equal intervals of arrival time.

    All batches are transformed together, so any table that ``transform`` joins is scanned only once. Each batch is
    logged after its upsert, so a failure between the two steps only causes it to be reapplied.
    """
    applied_log = VersionedTable(
        table.spark, f"{table.path}/applied_updates", "update_id bigint"
    )
    with working_folder(table.spark, "updates") as staging_dir:
        pending_ids = (
            updates.select("update_id")
            .distinct()
            .join(applied_log.read(), "update_id", "left_anti")
        )
        if applied_log.last_batch() is not None:
            pending_updates = lookup_join(
                updates,
                write_table(pending_ids, staging_dir, "new_ids"),
                "update_id",
                "left_semi",
            )
            updates = write_table(pending_updates, staging_dir, "pending")
        min_ts, max_ts = updates.agg(F.min("received_at"), F.max("received_at")).first()
        if min_ts is None:
            return
        boundaries = {
            min_ts + (max_ts - min_ts) * index // num_batches
            for index in range(1, num_batches)
        } - {max_ts}
        first_batch_id = table.last_batch() + 1
        batch_expr = sum(
            (
                flag(col("received_at") > _time_literal(boundary))
                for boundary in boundaries
            ),
            lit(first_batch_id),
        )
        changed_orders = first_per_key(
            updates.withColumn("batch", batch_expr),
            ["order_id", "batch"],
            update_precedence(),
        )
        staged_df = write_table(
            transform(changed_orders), staging_dir, "changes", partition_by="batch"
        )
        for batch_id in range(first_batch_id, first_batch_id + len(boundaries) + 1):
            table.upsert(
                staged_df.filter(col("batch") == batch_id).drop("batch"), batch_id
            )
            applied_log.append(
                updates.filter(batch_expr == batch_id).select("update_id").distinct(),
                batch_id,
            )


def _time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
