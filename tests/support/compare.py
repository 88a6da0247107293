"""Helpers for creating test DataFrames, inspecting results, and comparing them with expected rows or reference SQL."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.catalog import Query, get_sql_statement, with_shared_definitions

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}

# Force large-data code paths on small tables: disable auto-broadcast and partition coalescing, and trigger salting.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.marketloom.hotKeyRows": "20",
}


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so that later actions don't need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output directly from the JVM, since capturing stdout isn't thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids)))


def read_exported_records(export_dir: Path | str, name: str) -> list[tuple]:
    """Read a CSV export with the standard CSV reader and return the header followed by all records."""
    records = []
    for part_file in sorted(Path(export_dir, f"{name}.csv").glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += list(map(tuple, csv.reader(file)))[1 if records else 0 :]
    return records


def run_sql(statement: str, data_dir: str):
    """Register the Parquet tables in ``data_dir`` as DuckDB views and return the statement's relation."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if part_files := list(
            map(str, sorted(path.glob("*.parquet")) if path.is_dir() else [path])
        ):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet({part_files})"
            )
    return connection.sql(statement)


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement with the library's shared SQL definitions in scope and return its rows."""
    return run_sql(with_shared_definitions(statement), data_dir).fetchall()


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that rows match within floating-point tolerance, comparing as multisets unless ``ordered``."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, query: Query, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame's column names, types and rows match the query's reference SQL."""
    expected = run_sql(get_sql_statement(query), data_dir)
    actual_types = [
        _DUCKDB_TYPES.get(spark_type, spark_type.upper()) for _, spark_type in df.dtypes
    ]
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert actual_types == list(
        map(str, expected.types)
    ), f"{actual_types} != {expected.types}"
    assert_rows(df, expected.fetchall(), ordered)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]
