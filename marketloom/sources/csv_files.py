"""The CSV dialect of the marketplace exports and a report writer that uses it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketloom.sources.schemas import TEXT, schema_of

# Comma-delimited, with quotes escaped by doubling. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.csv"


def export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV export ``name`` with ``df`` and read it back with all columns as strings.

    The part files preserve row order. An empty export still has a header.
    """
    if len(df.columns) == 1:
        # A single null column would produce a blank line, which readers skip. An empty string is quoted instead.
        df = df.select(col(df.columns[0]).cast("string")).fillna("")
    path = export_path(folder, name)
    df.write.options(**CSV_DIALECT, header=True).mode("overwrite").csv(path)
    string_schema = schema_of(**dict.fromkeys(df.columns, TEXT))
    return (
        df.sparkSession.read.options(**CSV_DIALECT, header=True, multiLine=True)
        .schema(string_schema)
        .csv(path)
    )
