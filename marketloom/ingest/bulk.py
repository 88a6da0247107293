"""Bulk-load one trusted CSV export of any size per raw table, failing on a malformed record or key violation.

Spark's CSV reader can only split a file across tasks if no quoted value contains a line break. Exports are therefore
read as plain text, which is always splittable, and multiline records are reassembled before parsing.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    from_csv,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from marketloom.functions.numeric import flag
from marketloom.operators.keys import check_key
from marketloom.operators.ordering import with_running_totals
from marketloom.session import run_concurrently
from marketloom.sources.csv_files import CSV_DIALECT, export_path
from marketloom.sources.schemas import KEYED_RAW_TABLES, RAW_SCHEMAS
from marketloom.sources.scratch import materialize, working_folder
from marketloom.sources.tables import write_table

# A multiline record larger than this is assumed to be the result of two stray quotes.
MAX_RECORD_BYTES = 64 * 2**20

_STRICT_DIALECT = {**CSV_DIALECT, "mode": "FAILFAST"}
# Identifies an input split: the byte range of a file read by one task.
_SPLIT_KEY = ["file", "offset"]


class BrokenQuotingError(ValueError):
    """Raised when a quote in an export is never closed, or stays open beyond the maximum record size."""


def load_exports(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    tables: Iterable[str] = RAW_SCHEMAS,
) -> dict[str, DataFrame]:
    """Overwrite ``tables`` in ``output_dir`` from ``<csv_dir>/<table>.csv`` and return the written tables.

    All exports are staged and their keys validated before any table is overwritten, so invalid input leaves every
    table unchanged.
    """
    with working_folder(spark, "bulk") as staging_dir:

        def stage_table(table: str) -> DataFrame:
            staged = write_table(
                read_export(spark, export_path(csv_dir, table), table),
                staging_dir,
                table,
            )
            if table in KEYED_RAW_TABLES:
                check_key(staged, staged.columns[:1], table, strict=True)
            return staged

        validated = run_concurrently(spark, stage_table, tables)
        return run_concurrently(
            spark,
            lambda table: write_table(validated[table], output_dir, table),
            validated,
        )


def read_export(
    spark: SparkSession, path: str, table: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a CSV file or directory with the raw schema of ``table``. Each file's first record is its header."""
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("text"),
        col("value").isin("", "\r").alias("is_blank"),
        # A line with an odd number of quotes opens or closes a multiline value.
        (regexp_count("value", lit('"')) % 2).alias("toggles"),
    )
    records = _assemble_records(materialize(lines, "lines"), max_record_bytes)
    values = from_csv(
        regexp_replace("text", r"\r\z", ""),
        RAW_SCHEMAS[table].simpleString(),
        _STRICT_DIALECT,
    )
    return records.select(values.alias("values")).select("values.*")


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return the ``text`` of each non-header record. Records are only shuffled if at least one is multiline."""
    split_stats = materialize(_compute_split_stats(lines), "splits")
    if unclosed := split_stats.filter(col("in_file") % 2 == 1).first():
        raise BrokenQuotingError(f"{unclosed.file} has a quote that is never closed.")
    lines = lines.join(split_stats, _SPLIT_KEY)
    is_data = ~col("is_blank") & ~col("line_no").eqNullSafe(col("header_line"))
    if split_stats.filter(col("in_file") > 0).isEmpty():
        return lines.filter(is_data).select("text")

    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    toggles_before = (
        col("before_split") + F.sum("toggles").over(split_window) - col("toggles")
    )
    lines = materialize(
        lines.withColumns({"continues": toggles_before % 2 == 1, "is_data": is_data}),
        "marked_lines",
    )
    is_fragment = col("continues") | (col("toggles") == 1)
    multiline = _merge_multiline_records(lines.filter(is_fragment), max_record_bytes)
    return (
        lines.filter(~is_fragment)
        .unionByName(multiline, allowMissingColumns=True)
        .filter("is_data")
        .select("text")
    )


def _compute_split_stats(lines: DataFrame) -> DataFrame:
    """Return each split's quote toggle counts (``before_split``, ``in_file``) and its ``header_line``, if any."""
    file_window = Window.partitionBy("file")
    first_line = F.min(when(~col("is_blank"), col("line_no"))).alias("first_line")
    has_header = count("first_line").over(file_window.orderBy("offset")) == 1
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.sum("toggles").alias("toggles"), first_line)
        .select(
            *_SPLIT_KEY,
            (
                F.sum("toggles").over(file_window.orderBy("offset")) - col("toggles")
            ).alias("before_split"),
            F.sum("toggles").over(file_window).alias("in_file"),
            when(has_header, col("first_line")).alias("header_line"),
        )
    )


def _merge_multiline_records(fragments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble multiline records, returning the ``text`` and ``is_data`` flag of each."""
    record_no = {"record_no": flag(~col("continues"))}
    records = with_running_totals(
        fragments, [*_SPLIT_KEY, "line_no"], record_no
    ).groupBy("file", "record_no")
    sizes = records.agg(F.sum(octet_length("text") + 1).alias("bytes"))
    if oversized := sizes.filter(col("bytes") > max_record_bytes).first():
        raise BrokenQuotingError(
            f"{oversized.file} has a quote that stays open for {oversized.bytes} bytes."
        )
    ordered = sort_array(collect_list(struct("offset", "line_no", "text", "is_data")))
    return records.agg(
        array_join(ordered["text"], "\n").alias("text"),
        ordered[0]["is_data"].alias("is_data"),
    )
