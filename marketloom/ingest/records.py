"""Parse landed files into numbered, validated records using Spark expressions.

Spark's CSV reader reports neither a record's position in its file nor why it was rejected. Both are
needed to fix quarantined records, so files are parsed with two regular expressions instead.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StructType,
    TimestampNTZType,
)

from marketloom.operators.sizes import ensure_parallelism
from marketloom.sources.schemas import RAW_SCHEMAS, TEXT

REJECTED_SCHEMA = (
    "file_id bigint, record_no bigint, table_name string, reason string, record string"
)

# A record ends at the next unquoted line ending; blank lines don't match. Possessive quantifiers
# never backtrack, so a review comment of any length matches in linear time without growing the stack.
_RECORD = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?)++'
# A field ends at the next unquoted comma.
_FIELD = r'((?:[^",]++|"[^"]*+"?)*+),'

# Required format per data type. A cast alone would also accept "1e3", " 7" or a date without a time.
# Digits beyond a column's scale are rounded half up, as in SQL; values that overflow are rejected.
_VALUE_FORMATS = {
    IntegerType: r"[+-]?\d+",
    DecimalType: r"[+-]?(\d+\.?\d*|\.\d+)",
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def parse_records(landing: DataFrame, tables: Iterable[str] = RAW_SCHEMAS) -> DataFrame:
    """Parse the files for ``tables`` into one row per record.

    Returns file_id, table_name, ``record_no`` (1-based, excluding the header and blank lines), the
    raw ``record``, its ``fields`` and ``first_field``, and the rejection ``reason``:
    field_count, bad_value, or null if the record matches its table's schema.
    """
    tables = list(tables)
    exploded = posexplode(regexp_extract_all("content", lit(_RECORD), 0)).alias(
        "index", "record"
    )
    files = ensure_parallelism(
        landing.filter(col("table_name").isin(tables)), "file_id"
    )
    records = files.select("file_id", "table_name", exploded)
    reason = coalesce(
        *(
            when(
                col("table_name") == table, _schema_violation_reason(RAW_SCHEMAS[table])
            )
            for table in tables
        )
    )
    return _with_fields(records.filter(col("index") > 0)).select(
        "file_id",
        "table_name",
        col("index").cast("long").alias("record_no"),
        "record",
        "fields",
        _value(0, TEXT).alias("first_field"),
        reason.alias("reason"),
    )


def cast_valid_records(
    records: DataFrame, table: str, *passthrough_cols: str
) -> DataFrame:
    """Cast the valid records of ``table`` to its schema and append ``passthrough_cols``."""
    valid_records = records.filter(
        (col("table_name") == table) & col("reason").isNull()
    )
    typed_cols = (
        _value(index, field.dataType).alias(field.name)
        for index, field in enumerate(RAW_SCHEMAS[table])
    )
    return valid_records.select(*typed_cols, *passthrough_cols)


def rejected(records: DataFrame) -> DataFrame:
    """Return the rejected records with their source position, rejection reason and raw text."""
    return records.filter(col("reason").isNotNull()).select(
        "file_id", "record_no", "table_name", "reason", "record"
    )


def _with_fields(records: DataFrame) -> DataFrame:
    record = col("record")
    quoted_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(_FIELD)), _unquote
    )
    return records.withColumn(
        "fields",
        when(record.contains('"'), quoted_fields).otherwise(split(record, ",")),
    )


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def _value(index: int, data_type: DataType) -> Column:
    text = get("fields", index)
    return when(text != "", text).try_cast(data_type)


def _schema_violation_reason(schema: StructType) -> Column:
    """Return the reason the fields violate the schema, or null if they are valid."""
    violations = []
    for index, field in enumerate(schema):
        if pattern := _VALUE_FORMATS.get(type(field.dataType)):
            text = get("fields", index)
            violations.append(
                (text != "")
                & ~(
                    text.rlike(rf"\A{pattern}\z")
                    & text.try_cast(field.dataType).isNotNull()
                )
            )
    return when(size("fields") != len(schema), "field_count").when(
        reduce(or_, violations, lit(False)), "bad_value"
    )
