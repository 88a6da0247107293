"""Record-by-record reference implementation of the load using Python's CSV reader, for verifying the Spark load."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from marketloom.sources.schemas import KEYED_RAW_TABLES, RAW_SCHEMAS
from tests.support.marketplace import read_rows


class Record(NamedTuple):
    file_id: int
    record_no: int
    table_name: str
    reason: str | None
    values: tuple | None


def validate_records(data_dir: str, check_keys: bool = True) -> list[Record]:
    """Validate the landing files of known tables and return each record with its typed values or rejection reason."""
    records, seen_keys = [], defaultdict(set)
    for file in sorted(
        read_rows(data_dir, "landing_files"), key=lambda file: file["file_id"]
    ):
        table = file["table_name"]
        if table not in RAW_SCHEMAS:
            continue
        csv_rows = list(
            filter(None, csv.reader(io.StringIO(file["content"], newline="")))
        )
        for record_no, fields in enumerate(csv_rows[1:], start=1):
            reason, values = _parse_fields(fields, table)
            if check_keys and table in KEYED_RAW_TABLES and not reason:
                key = values[0]
                reason = (
                    "null_key"
                    if key is None
                    else "repeated_key" if key in seen_keys[table] else None
                )
                seen_keys[table].add(key)
            records.append(Record(file["file_id"], record_no, table, reason, values))
    return records


def accepted_rows(records: list[Record], table: str) -> list[tuple]:
    return [
        record.values
        for record in records
        if record.table_name == table and not record.reason
    ]


def _parse_fields(fields: list[str], table: str) -> tuple[str | None, tuple | None]:
    data_types = [field.dataType for field in RAW_SCHEMAS[table]]
    if len(fields) != len(data_types):
        return "field_count", None
    try:
        return None, tuple(map(_value, fields, data_types))
    except ValueError:
        return "bad_value", None


def _value(text: str, data_type: DataType) -> object:
    if not text or isinstance(data_type, StringType):
        return text or None
    if isinstance(data_type, TimestampNTZType) and len(text) == 19:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if (
        isinstance(data_type, IntegerType)
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    if isinstance(data_type, DecimalType) and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]*)?", text
    ):
        number = Decimal(text).quantize(
            Decimal(10) ** -data_type.scale, ROUND_HALF_UP, Context(prec=99)
        )
        if abs(number) < 10 ** (data_type.precision - data_type.scale):
            return number
    raise ValueError(text)
