"""Streaming jobs over the order change feed: status counts, late delivery rates and stuck shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    to_date,
    window,
)

from marketloom.functions.numeric import safe_divide
from marketloom.functions.rules import DELIVERED, SHIPPED, has_status, order_measures
from marketloom.functions.temporal import days_between
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import write_table
from marketloom.sources.versioned import KeyedTable, VersionedTable
from marketloom.streaming.job import StreamJob, UpsertJob, add_to_totals
from marketloom.warehouse.incremental import current_versions
from marketloom.warehouse.semantic import with_analyst_names


class StatusCounts(StreamJob):
    """Counts total and late orders by current status.

    Counts are updated incrementally: for each order in a batch, the previous status is decremented
    and the new one incremented. Only the hash partitions that can contain the batch's orders are
    read from the stored versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = KeyedTable(
            spark,
            f"{folder}/order_versions",
            "order_id string, changed_at timestamp_ntz, update_id bigint, order_status string, is_late_delivery int",
            "order_id",
            by_hash=True,
        )
        self.counts = VersionedTable(
            spark,
            f"{folder}/status_counts",
            "order_status string, orders bigint, late_orders bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions = stream_df.withColumns(order_measures())
        return versions.select(
            "order_id", "changed_at", "update_id", "order_status", "is_late_delivery"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "statuses") as work_dir:
            incoming_df = write_table(current_versions(batch_df), work_dir, "arrived")
            previous_df = write_table(
                self.versions.read_keys(incoming_df, before=batch_id), work_dir, "old"
            )
            latest_df = current_versions(previous_df.unionByName(incoming_df))
            self.versions.upsert(latest_df, batch_id)
            count_deltas = self._as_counts(latest_df, 1).unionByName(
                self._as_counts(previous_df, -1)
            )
            counts = add_to_totals(
                self.counts, count_deltas, ["order_status"], batch_id
            )
            self.counts.replace(counts.filter(col("orders") > 0), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def replaced_tables(self) -> list[VersionedTable]:
        return [self.versions, self.counts]

    @staticmethod
    def _as_counts(versions: DataFrame, sign: int) -> DataFrame:
        late_orders = col("is_late_delivery") * sign
        return versions.select(
            "order_status", lit(sign).alias("orders"), late_orders.alias("late_orders")
        )


class RollingLateRate(UpsertJob):
    """Computes the late rate of reported deliveries over sliding windows of ``days`` days, starting each midnight."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        super().__init__(spark, folder)
        self.days = days
        schema = "period_start date, deliveries bigint, late_deliveries bigint, late_rate double"
        self.table = KeyedTable(spark, f"{folder}/late_rates", schema, "period_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        deliveries = stream_df.filter(has_status(DELIVERED)).withColumns(
            order_measures()
        )
        # Streaming deduplication has no partial aggregation, so deduplicate per input partition first
        # to keep a heavily duplicated update from skewing a single task.
        deduplicated_df = (
            deliveries.select(
                "update_id",
                "changed_at",
                "is_late_delivery",
                spark_partition_id().alias("input"),
            )
            .dropDuplicates(["update_id", "input"])
            .dropDuplicates(["update_id"])
        )
        return (
            deduplicated_df.groupBy(window("changed_at", f"{self.days} days", "1 day"))
            .agg(
                count("*").alias("deliveries"),
                F.sum("is_late_delivery").alias("late_deliveries"),
            )
            .select(
                to_date("window.start").alias("period_start"),
                "deliveries",
                "late_deliveries",
                safe_divide("late_deliveries", "deliveries").alias("late_rate"),
            )
        )


class StuckShipments(StreamJob):
    """Alerts on shipped orders that are past their estimated delivery as of the feed's latest event time.

    The state store tracks the latest version of every order. Only in-transit orders are persisted and
    re-evaluated as event time advances, so the cost of a batch doesn't grow with the order history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        shipment_schema = (
            "order_id string, carrier_ts timestamp_ntz, estimated_ts timestamp_ntz"
        )
        self.clock = VersionedTable(
            spark, f"{folder}/clock", "changed_at timestamp_ntz"
        )
        self.in_transit = VersionedTable(spark, f"{folder}/in_transit", shipment_schema)
        self.alerts = VersionedTable(
            spark, f"{folder}/alerts", f"{shipment_schema}, days_overdue int"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Structs compare field by field, so the max is the order's latest version.
        version = struct(
            "changed_at", "update_id", "order_status", "carrier_ts", "estimated_ts"
        )
        latest_df = (
            with_analyst_names(stream_df)
            .groupBy("order_id")
            .agg(F.max(version).alias("current"))
        )
        return latest_df.select("order_id", "current.*")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(self.spark, "shipments") as work_dir:
            self._track(write_table(batch_df, work_dir, "changed"), batch_id)
        max_event_time = self.clock.read().scalar()
        overdue = self.in_transit.read().filter(col("estimated_ts") < max_event_time)
        self.alerts.replace(
            overdue.withColumn(
                "days_overdue", days_between("estimated_ts", max_event_time)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def replaced_tables(self) -> list[VersionedTable]:
        return [self.clock, self.in_transit, self.alerts]

    def _track(self, changed_df: DataFrame, batch_id: int) -> None:
        """Advance the latest event time and apply the order changes to the in-transit table."""
        event_times = self.clock.read(before=batch_id).unionByName(
            changed_df.select("changed_at")
        )
        self.clock.replace(
            event_times.agg(F.max("changed_at").alias("changed_at")), batch_id
        )

        unchanged_df = self.in_transit.read(before=batch_id).join(
            changed_df, "order_id", "left_anti"
        )
        shipped_df = changed_df.filter(has_status(SHIPPED)).select(
            *unchanged_df.columns
        )
        self.in_transit.replace(unchanged_df.unionByName(shipped_df), batch_id)
