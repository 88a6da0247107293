import random
from itertools import pairwise
from os.path import commonprefix

from marketloom.llm.corpus import WHITE_SPACE, stored_steps
from marketloom.llm.line_dedup import remove_repeated_lines
from marketloom.llm.suffix_array import suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    keeps_extra_columns,
    random_words,
)
from tests.support.compare import create_df


def filled_lines(text: str | None) -> list[str]:
    return [
        line.strip(WHITE_SPACE)
        for line in (text or "").split("\n")
        if line.strip(WHITE_SPACE)
    ]


def brute_force(
    texts: list[str | None], min_lines: int, long_line_chars: int
) -> list[list[str]]:
    seen, results = set(), []
    for lines in map(filled_lines, texts):
        removed = set()
        for start, line in enumerate(lines):
            for length in {min_lines, 1 if len(line) >= long_line_chars else min_lines}:
                run = tuple(lines[start : start + length])
                if len(run) == length:
                    removed.update(range(start, start + length) if run in seen else ())
                    seen.add(run)
        results.append(
            [line for index, line in enumerate(lines) if index not in removed]
        )
    return results


def test_suffix_array_is_sorted_with_correct_lcp_values(spark, as_if_large):
    rng = random.Random(0)
    shared = rng.choices(range(3), k=13)
    sequences = [rng.choices(range(3), k=rng.randrange(1, 14)) for _ in range(30)]
    sequences += [
        [0] * 15,
        [0] * 11,
        shared,
        shared,
        shared[:11] + [7],
        [5] + shared[2:],
        shared[:7] + shared[8:],
    ]
    # Assign two sequences to each document, separated by a gap in positions.
    suffixes = {
        (i // 2, i % 2 * 100 + start): symbols[start:]
        for i, symbols in enumerate(sequences)
        for start in range(len(symbols))
    }
    symbol_rows = [(*key, suffix[0]) for key, suffix in suffixes.items()]
    symbols_df = create_df(spark, symbol_rows, "doc_id long, position int, symbol long")
    with stored_steps(spark, "test") as store:
        rows = sorted(
            suffix_array(symbols_df, store).collect(), key=lambda row: row.rank
        )

    ranked_suffixes = [suffixes[row.doc_id, row.position] for row in rows]
    assert [row.rank for row in rows] == list(range(len(suffixes)))
    assert ranked_suffixes == sorted(suffixes.values())
    assert [row.lcp for row in rows] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(ranked_suffixes)),
    ]
    assert len({row.block for row in rows}) > 1


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    line_pool = ["a", "b", " b\r", "c", "", "a line that is long", "another long line"]
    texts = [
        "\n".join(rng.choices(line_pool + random_words(rng, 1), k=rng.randrange(9)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["p\nq\nr\ns"] * 80,
        "\n".join([*random_words(rng, 30_000), "q", "r", "s"]),
    ]

    cleaned = by_id(
        remove_repeated_lines(corpus(spark, texts), min_lines=3, long_line_chars=17)
    )
    assert [filled_lines(row.text) for row in cleaned] == brute_force(texts, 3, 17)
    assert all(
        row.text == text
        for row, text in zip(cleaned, texts, strict=True)
        if not row.n_removed_lines
    )


def test_keeps_only_first_occurrence_of_short_boilerplate_lines(spark, as_if_large):
    texts = [f"Home\npage {i}\nAll rights reserved." for i in range(200)]
    texts += [
        "one\nSee you.",
        "two\n See you.\nthree\ntwo",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    cleaned = by_id(remove_repeated_lines(corpus(spark, texts)))
    assert [row.text for row in cleaned[:200]] == [
        texts[0],
        *(f"page {i}" for i in range(1, 200)),
    ]
    assert cleaned[199].removed_runs == [(0, 1, 0), (2, 3, 0)]
    assert [filled_lines(row.text) for row in cleaned] == brute_force(texts, 1, 50)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_corpus(
        spark, "a\nb\nnew\n\na\n\nb\nend\na", "n_removed_lines", "removed_runs"
    )
    cleaned = by_id(remove_repeated_lines(docs))
    assert [(row.text, row.n_removed_lines) for row in cleaned] == [
        ("a\nb\nnew\n\nend", 4),
        ("", 9),
        (None, 0),
    ]
    assert [row.removed_runs for row in cleaned] == [
        [(4, 7, 1), (8, 9, 1)],
        [(0, 9, 1)],
        [],
    ]
    assert keeps_extra_columns(cleaned)

    cleaned = by_id(remove_repeated_lines(docs, min_lines=2))
    assert [(row.text, row.n_removed_lines) for row in cleaned] == [
        ("a\nb\nnew\n\nend\na", 3),
        ("", 9),
        (None, 0),
    ]
    assert [row.removed_runs for row in cleaned] == [[(4, 7, 1)], [(0, 9, 1)], []]
    assert keeps_extra_columns(cleaned)
    assert remove_repeated_lines(docs.limit(0)).collect() == []
