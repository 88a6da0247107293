import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from marketloom.llm.byte_pairs import BatchEncoder, read_vocabulary
from marketloom.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    keeps_extra_columns,
    tokenizer_file,
)
from tests.support.compare import physical_plan

BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\x85\xa0　\0'stmdla1.!é日🙂SΣİ²\u0301\x1c",
    "re",
    "ve",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[BYTE_LEVEL, "word_bpe_49k.json"])
def assert_as_library(request):
    path = tokenizer_file(request.param)
    encoder = BatchEncoder(read_vocabulary(path))
    tokenizer = Tokenizer.from_file(path)

    def assert_encodings_match(texts: list[str]) -> None:
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, offsets = encoder.encode(texts)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected_ids
        assert encoder.count(texts).tolist() == list(map(len, expected_ids))

    return assert_encodings_match


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_and_ids_match_tokenizers_library(assert_as_library, texts):
    assert_as_library(texts)


def test_repeated_characters_merge_left_to_right(assert_as_library):
    assert_as_library(
        [character * length for character in "a0.- \né" for length in range(70)]
    )


def test_character_classes_match_library_for_first_two_unicode_planes(
    assert_as_library,
):
    assert_as_library(
        [
            " ".join(
                f"a{chr(code_point)}1"
                for code_point in (*range(0xD800), *range(0xE000, 0x20000))
            )
        ]
    )


def test_counts_edge_case_and_long_texts_without_truncation(spark, expected):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        "a" * 300_000,
        "Unquestionably international. " * 80_000,
    ]
    counts_df = count_tokens(corpus(spark, texts), tokenizer_file(BYTE_LEVEL))
    assert [row.n_tokens for row in by_id(counts_df)] == expected(texts)


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    counts_df = count_tokens(
        edge_case_corpus(spark, "two words", "n_tokens"), tokenizer_file(BYTE_LEVEL)
    )
    rows = counts_df.collect()
    assert [row.n_tokens for row in rows] == [2, 2, 2, 0, 2, 0]
    assert keeps_extra_columns(rows)
    assert "Exchange" not in physical_plan(counts_df)
    assert count_tokens(corpus(spark, []), tokenizer_file(BYTE_LEVEL)).collect() == []


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    tokenizer.normalizer = normalizers.NFKC()
    tokenizer.save(f"{tmp_path}/other.json")
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(f"{tmp_path}/other.json")
