"""Compare query results on the sample corpus with the reference SQL and the `tokenizers` library."""

import math
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketloom.llm import queries
from tests.llm.support import by_id, tokenizer_file
from tests.support.compare import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.passage_dedup, queries.near_duplicates],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query, sample_dir)


def test_token_counts(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))
    expected = [
        (
            row.doc_id,
            len(row.text.encode()),
            n_tokens := len(tokenizer.encode(row.text)),
            n_tokens > 512,
        )
        for row in by_id(queries.read_table(spark, small_dir, "documents"))
    ]
    assert_rows(queries.token_counts(spark, small_dir), expected)


def test_packed_sequences_contain_every_piece_and_are_nearly_full(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    expected = []
    for row in by_id(queries.read_table(spark, small_dir, "documents")):
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (row.doc_id, index, 4096 * index, len(piece), zlib.crc32(piece))
            for index, piece in pieces
        ]
    packed = queries.packed_sequences(spark, small_dir).collect()
    assert_rows([row[:5] for row in packed], expected)
    assert (
        len({row.sequence_id for row in packed})
        <= math.ceil(sum(row.length for row in packed) / 4096) + 1
    )
