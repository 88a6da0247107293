"""Streaming jobs for daily sales totals and payment reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when, xxhash64

from marketloom.functions.numeric import MONEY, money_total, coalesce_zero
from marketloom.functions.rules import order_measures
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join, prefilter_by_keys
from marketloom.sources import files
from marketloom.sources.hashed import key_hashes, read_by_hash, write_by_hash
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import write_table
from marketloom.sources.versioned import KeyedTable, VersionedTable
from marketloom.streaming.job import StreamJob, UpsertJob, add_to_totals


class StaticLookup:
    """A lookup of the aggregate ``total`` per ``key`` of a static table, hash-partitioned by key at ``path``.

    It is recomputed only when the source table's row count or checksum changes.
    """

    def __init__(self, source_df: DataFrame, key: str, total: Column, path: str):
        spark = source_df.sparkSession
        totals = source_df.groupBy(key).agg(total)
        self.key = key
        self._path = path
        self._schema = totals.schema
        row_count, checksum = source_df.agg(
            count("*"), F.sum(xxhash64("*").cast("decimal(28,0)"))
        ).first()
        marker = f"{path}/_content_{row_count}_{checksum}"
        if not files.exists(spark, marker):
            write_by_hash(totals, path, key)
            files.write_text(spark, marker, "")

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the lookup rows for the batch's keys using partition pruning. The result may include other keys."""
        lookup_df = read_by_hash(
            batch_df.sparkSession,
            self._path,
            self._schema,
            key_hashes(batch_df, self.key),
        )
        return prefilter_by_keys(lookup_df, batch_df, self.key)


class DailySales(StreamJob):
    """Aggregates a stream of orders into running totals per purchase day and customer state."""

    def __init__(
        self, spark: SparkSession, folder: str, customers: DataFrame, items: DataFrame
    ):
        super().__init__(spark, folder)
        state = F.min("customer_state").alias("customer_state")
        gmv = money_total("price").alias("gmv")
        customers = customers.select("customer_id", "customer_state")
        items = items.select("order_id", "price")
        self.states = StaticLookup(
            customers, "customer_id", state, f"{folder}/customer_states"
        )
        self.values = StaticLookup(items, "order_id", gmv, f"{folder}/order_values")
        self.totals = VersionedTable(
            spark,
            f"{folder}/daily_sales",
            f"sales_date date, customer_state string, orders bigint, canceled_orders bigint, gmv {MONEY}",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("order_purchase_timestamp").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "sales") as work_dir:
            batch_df = write_table(batch_df, work_dir, "orders")
            orders_with_state = lookup_join(
                batch_df,
                self.states.rows_for(batch_df),
                "customer_id",
                salt_by="order_id",
            )
            increments = orders_with_state.join(
                self.values.rows_for(batch_df), "order_id", "left"
            ).select(
                to_date("order_purchase_timestamp").alias("sales_date"),
                "customer_state",
                lit(1).alias("orders"),
                order_measures()["is_canceled"].alias("canceled_orders"),
                coalesce_zero("gmv").alias("gmv"),
            )
            totals = add_to_totals(
                self.totals, increments, ["sales_date", "customer_state"], batch_id
            )
            self.totals.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()

    def replaced_tables(self) -> list[VersionedTable]:
        return [self.totals]


def union_order_amounts(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Union items and payments into one stream of ``due`` and ``paid`` amounts for ``PaymentMatching``."""
    return union_all(
        [
            items.select(
                "order_id",
                (coalesce_zero("price") + coalesce_zero("freight_value")).alias("due"),
            ),
            payments.select("order_id", coalesce_zero("payment_value").alias("paid")),
        ]
    )


class PaymentMatching(UpsertJob):
    """Maintains each order's amount due, amount paid and settlement status.

    Aggregating the union keeps one state row per order, regardless of which side arrives first. A
    stream-stream join would have to keep every item and payment in state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"order_id string, amount_due {MONEY}, amount_paid {MONEY}, settlement string"
        self.table = KeyedTable(spark, f"{folder}/settlements", schema, "order_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        due, paid = F.sum("due"), F.sum("paid")
        settlement = (
            when(due.isNull(), "no_items")
            .when(paid.isNull(), "no_payment")
            .when(paid < due, "underpaid")
            .when(paid > due, "overpaid")
            .otherwise("settled")
        )
        return (
            stream_df.filter(col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(
                money_total("due").alias("amount_due"),
                money_total("paid").alias("amount_paid"),
                settlement.alias("settlement"),
            )
        )
