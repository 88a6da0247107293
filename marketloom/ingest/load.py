"""Batch-load landed files into raw tables and a quarantine table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from marketloom.functions.rules import load_status
from marketloom.ingest.records import parse_records, rejected, cast_valid_records
from marketloom.operators.frames import row_counts, union_all
from marketloom.operators.joins import lookup_join, prefilter_by_keys
from marketloom.session import run_concurrently
from marketloom.sources.schemas import KEYED_RAW_TABLES, RAW_SCHEMAS
from marketloom.sources.scratch import working_folder
from marketloom.sources.tables import table_path, write_table

QUARANTINE = "quarantine"


@dataclass(frozen=True)
class LoadResult:
    """The raw tables and quarantine written by a load, read back from storage."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame

    def audit(self) -> DataFrame:
        """Return accepted and rejected record counts per table, largest first, with empty tables flagged."""
        rejected_counts = self.quarantine.groupBy("table_name").agg(
            count("*").alias("rejected_count")
        )
        audit = (
            row_counts(self.tables)
            .join(rejected_counts, "table_name", "left")
            .fillna(0)
        )
        return audit.withColumn("status", load_status("row_count")).orderBy(
            desc("row_count"), "table_name"
        )


def load_tables(
    landing: DataFrame, output_dir: str, tables: Iterable[str] = RAW_SCHEMAS
) -> LoadResult:
    """Overwrite ``tables`` in ``output_dir`` with the valid records from their files and quarantine the rest.

    The quarantine is partitioned by table, so loading a subset leaves the other tables and their
    rejected records unchanged.
    """
    spark, tables = landing.sparkSession, list(tables)
    with working_folder(spark, "load") as staging_dir:
        validated = validate_records(landing, tables, staging_dir)

        def write_output(name: str) -> DataFrame:
            if name == QUARANTINE:
                return _write_quarantine(validated, table_path(output_dir, QUARANTINE))
            return write_table(
                cast_valid_records(validated[name], name), output_dir, name
            )

        written = run_concurrently(spark, write_output, [QUARANTINE, *tables])
    return LoadResult({table: written[table] for table in tables}, written[QUARANTINE])


def validate_records(
    landing: DataFrame,
    tables: Sequence[str],
    staging_dir: str,
    existing: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return the ``parse_records`` output per table, adding rejection reasons for null and duplicate keys.

    Files are read, parsed and validated once, then written to ``staging_dir`` partitioned by target table, so each
    output reads only its own partition. Keys in the ``existing`` tables are treated as already accepted.
    """
    records = write_table(
        parse_records(landing, tables),
        staging_dir,
        "records",
        partition_by="table_name",
    )
    validated = {table: records.filter(col("table_name") == table) for table in tables}
    if keyed_tables := [table for table in tables if table in KEYED_RAW_TABLES]:
        key_sources = [
            records,
            *(
                _get_existing_keys(existing[table], validated[table], table)
                for table in keyed_tables
                if existing
            ),
        ]
        duplicates = write_table(
            _find_duplicate_keys(union_all(key_sources)), staging_dir, "repeated_keys"
        )
        for table in keyed_tables:
            validated[table] = _flag_key_violations(
                validated[table], duplicates.filter(col("table_name") == table)
            )
    return validated


def _write_quarantine(validated: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Overwrite and read back the given tables' quarantine partitions, using one write if all nine are given."""
    rejects = union_all(map(rejected, validated.values()))
    if validated.keys() == RAW_SCHEMAS.keys():
        writer = rejects.hint("rebalance", "table_name").write.option(
            "partitionOverwriteMode", "STATIC"
        )
        writer.parquet(path, "overwrite", "table_name")
    else:
        for table, records in validated.items():
            rejected(records).drop("table_name").write.parquet(
                f"{path}/table_name={table}", "overwrite"
            )
    quarantine = rejects.sparkSession.read.schema(rejects.schema).parquet(path)
    return quarantine.filter(col("table_name").isin(*validated)).select(rejects.columns)


def _get_existing_keys(
    existing: DataFrame, records: DataFrame, table: str
) -> DataFrame:
    """Return the existing keys without a record position, so they sort before every incoming record."""
    keys = existing.select(
        lit(table).alias("table_name"),
        col(RAW_SCHEMAS[table].names[0]).alias("first_field"),
    )
    return prefilter_by_keys(keys, records, "first_field")


def _record_position() -> Column:
    return struct("file_id", "record_no")


def _find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return the keys shared by multiple well-formed records, each with the position of its first occurrence.

    Only keys are shuffled. Duplicates are usually rare, so the records can be flagged without a shuffle.
    """
    keyed_records = records.filter(
        col("table_name").isin(*KEYED_RAW_TABLES)
        & col("reason").isNull()
        & col("first_field").isNotNull()
    )
    return (
        keyed_records.groupBy("table_name", "first_field")
        .agg(count("*").alias("claims"), F.min(_record_position()).alias("winner"))
        .filter(col("claims") > 1)
    )


def _flag_key_violations(records: DataFrame, duplicates: DataFrame) -> DataFrame:
    violation = when(col("first_field").isNull(), "null_key").when(
        _record_position() != col("winner"), "repeated_key"
    )
    first_occurrences = duplicates.select("first_field", "winner")
    joined = lookup_join(
        records, first_occurrences, "first_field", salt_by=["file_id", "record_no"]
    )
    return joined.withColumn("reason", coalesce("reason", violation))
