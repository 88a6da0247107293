import random

import pytest

from marketloom.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    keeps_extra_columns,
    random_words,
    words,
)
from tests.support.compare import assert_rows


def brute_force(texts: list[str | None], min_words: int) -> list[tuple]:
    seen, results = set(), []
    for tokens in map(words, texts):
        removed = set()
        for start in range(len(tokens) - min_words + 1):
            window = tuple(tokens[start : start + min_words])
            if window in seen:
                removed.update(range(start, start + min_words))
            seen.add(window)
        results.append(
            (
                [word for index, word in enumerate(tokens) if index not in removed],
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize(("min_words", "anchor_words"), [(20, 8), (6, 2)])
def test_matches_brute_force(spark, as_if_large, min_words, anchor_words):
    rng = random.Random(min_words)
    boilerplate = random_words(rng, 60)
    long_doc = random_words(rng, 40_000)
    word_lists = [
        random_words(rng, rng.randrange(90), vocabulary=rng.choice([1, 2, 3]))
        for _ in range(100)
    ]
    word_lists += [
        random_words(rng, 9)
        + boilerplate[rng.randrange(25) : -rng.randrange(1, 25)]
        + random_words(rng, 9)
        for _ in range(100)
    ]
    word_lists += [long_doc, long_doc[39_000:] + long_doc[:25], *[boilerplate] * 30]
    rng.shuffle(word_lists)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(word + rng.choice([" ", "\n", " \x0b"]) for word in tokens)
        for tokens in word_lists
    ]

    cleaned = by_id(
        remove_repeated_passages(corpus(spark, texts), min_words, anchor_words)
    )
    assert [(words(row.text), row.n_removed) for row in cleaned] == brute_force(
        texts, min_words
    )
    assert all(
        row.text == text
        for row, text in zip(cleaned, texts, strict=True)
        if not row.n_removed
    )


def test_finds_maximal_passages_and_ignores_matches_below_min_words(spark):
    rng = random.Random(0)
    original = random_words(rng, 200)
    partial_duplicates = [
        random_words(rng, 7) + original[30:150] + ["gap"] + original[:20],
        original[:19],
        original[180:],
    ]
    passages_df = repeated_passages(
        corpus(spark, map(" ".join, [original, *partial_duplicates]))
    )
    assert_rows(passages_df, [(1, 7, 127, 0), (1, 128, 148, 0), (3, 0, 20, 0)])


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_corpus(
        spark, " a b c\n\nd  a b c e\t", "n_removed", "removed_passages"
    )
    cleaned = by_id(remove_repeated_passages(docs, min_words=3, anchor_words=2))
    assert [(row.text, row.n_removed) for row in cleaned] == [
        (" a b c\n\nd  e\t", 3),
        ("", 8),
        (None, 0),
    ]
    assert keeps_extra_columns(cleaned)
    assert remove_repeated_passages(docs.limit(0)).collect() == []
