"""Small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support.compare import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Naïve café 日本語 🙂 é ΟΔΟΣ İ \x00 \x1c \x85   end\r\n\r\n",
    "it's they'll ''s 'S x're'd <|endoftext|><|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> 12345",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "start end count key row position size group stream block name facts docs _salt".split()


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with IDs starting at 0, out of order and spread across partitions."""
    return create_df(
        spark, reversed(list(enumerate(texts))), "doc_id long, text string"
    ).repartition(3)


def edge_case_corpus(
    spark: SparkSession, text: str, *overwritten_columns: str
) -> DataFrame:
    """Create a corpus with duplicate IDs, nulls and extra columns.

    ``text`` appears under IDs 1 (twice), 2 (shared with an empty text) and null. ID 3 has a null text.
    """
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text, "a"),
        (2, "", "a"),
        (None, text, "a"),
        (3, None, None),
    ]
    extra_columns = [*CONFLICTING_COLUMN_NAMES, *overwritten_columns]
    schema = ", ".join(
        [
            "doc_id long, text string, source string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    return create_df(spark, [(*row, *extra_columns) for row in rows], schema)


def keeps_extra_columns(rows: Iterable[Row]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def by_id(result: DataFrame) -> list[Row]:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        result.collect(), key=lambda row: -1 if row.doc_id is None else row.doc_id
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
