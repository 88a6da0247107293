import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketloom.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from marketloom.llm.queries import training_pieces
from marketloom.llm.token_pieces import tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    random_words,
    tokenizer_file,
)
from tests.support.compare import assert_rows, create_df, collect_rows


def decode_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_swapping_smallest_piece_for_two_uses_fewer_bins_than_greedy():
    assert best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10) == [[5, 3, 2], [4, 4, 2]]


def test_swaps_only_when_two_distinct_pieces_improve_fit():
    assert best_two_fit(np.array([10, 7, 4]), 18) == [[10, 7], [4]]
    assert best_two_fit(np.array([10, 7, 4, 3]), 18) == [[10, 7], [4, 3]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_packs_each_piece_once_and_leaves_no_mergeable_bins(lengths):
    bins = best_two_fit(np.array(lengths, int), 30)
    assert Counter(length for bin_lengths in bins for length in bin_lengths) == Counter(
        lengths
    )
    bin_loads = sorted(map(sum, bins))
    assert max(bin_loads, default=0) <= 30
    assert len(bin_loads) < 2 or bin_loads[0] + bin_loads[1] > 30


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="length"):
        best_two_fit(np.array([length]), 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(" ".join(random_words(rng, rng.randrange(12))) for _ in range(300)),
    ]
    texts += ["".join(rng.choices("aA's1.́Σ \n\x0b\x1c", k=40)) for _ in range(100)] + [
        "long text " * 30_000
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(corpus(spark, texts), tokenizer_file(name), 64, 1),
        64,
        group_pieces=800,
    )
    sequences = {
        row.sequence_id: decode_token_ids(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }

    restored = [[] for _ in texts]
    for piece in sorted(packed_df.collect(), key=lambda row: row.piece):
        assert piece.start == 64 * piece.piece == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert restored == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.02 * math.ceil(sum(map(len, restored)) / 64)


def test_packing_equal_length_pieces_is_independent_of_partitioning(spark):
    pieces_df = create_df(
        spark,
        [(doc_id, 0, 3, "x") for doc_id in range(40)],
        "doc_id long, piece int, length long, offset string",
    )
    assert_rows(
        pack_pieces(pieces_df.repartition(5), 10, 15),
        collect_rows(pack_pieces(pieces_df, 10, 15)),
    )


def test_packs_edge_case_rows_once_and_handles_empty_input(spark):
    docs = edge_case_corpus(spark, "the text", "piece", "length")
    packed = by_id(pack_pieces(training_pieces(docs), 4096))
    assert [(row.doc_id, row.length, row.offset) for row in packed] == [
        (1, 3, 0),
        (2, 3, 3),
        (3, 1, 6),
    ]
    assert pack_pieces(training_pieces(docs.limit(0)), 4096).collect() == []
