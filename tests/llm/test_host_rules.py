import random
from collections import Counter

from pyspark.sql.functions import col, lit

from marketloom.llm.host_rules import extract_host, apply_host_rules, text_measures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    random_words,
    words,
)
from tests.support.compare import create_df, physical_plan, collect_rows

VALID_TEXT = " ".join(random_words(random.Random(0), 60))


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_measures_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c d",
        "ab c d a bc d",
        "x\nx\r\nx\n \n \n<#>",
    ]
    texts += [
        "".join(rng.choices("ab|é \n\t", k=rng.randrange(80))) for _ in range(150)
    ]
    texts.append(" ".join(random_words(rng, 150_000, vocabulary=90)))
    rows = by_id(
        corpus(spark, texts).select(
            "doc_id", text_measures(col("text")).alias("measures")
        )
    )
    assert [tuple(row.measures) for row in rows] == list(map(brute_force, texts))


def test_rejects_low_quality_host_but_smooths_failure_rate_of_small_host(
    spark, as_if_large
):
    pages = {f"plain{i}": [VALID_TEXT] * 18 + ["short"] * 2 for i in range(20)}
    pages |= {
        "hot": [VALID_TEXT] * 300,
        "farm": [VALID_TEXT] * 5 + [f"{VALID_TEXT} {'#' * 9}"] * 45,
        "new": [VALID_TEXT, "short", "short"],
    }
    pages[None] = [VALID_TEXT] + ["short"] * 30
    rows = [(host, text) for host, texts in pages.items() for text in texts]
    docs = create_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    result = apply_host_rules(docs)
    plan, result = physical_plan(result), result.collect()

    kept_counts = Counter(row.host for row in result if row.kept)
    assert (
        kept_counts["plain0"],
        kept_counts["hot"],
        kept_counts["farm"],
        kept_counts["new"],
        kept_counts[None],
    ) == (18, 300, 0, 1, 1)
    rates = {row.host: row.host_failure_rate for row in result}
    assert 0 < rates["hot"] < rates["plain0"] < rates["new"] < 0.5 < rates["farm"] < 0.9
    assert rates[None] is None
    assert "_salt" in plan and "Python" not in plan


def test_base_rule_threshold_boundaries(spark):
    unique_words = random_words(random.Random(2), 50)
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:30] + ["x"] * 30,
        unique_words[:29] + ["x"] * 31,
    ]
    result_df = apply_host_rules(corpus(spark, map(" ".join, word_lists)), lit("host"))
    assert [(row.base_failed, row.kept) for row in by_id(result_df)] == [
        (fails, not fails) for fails in (1, 0, 0, 1)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_corpus(spark, VALID_TEXT, "kept", "host", "n_words")
    assert [row.doc_id for row in by_id(apply_host_rules(docs)) if row.kept] == [
        None,
        1,
        1,
        2,
    ]
    assert apply_host_rules(docs.limit(0)).collect() == []


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.com/a?b#c",
        "http://m.example.org:80",
        "http://m.example",
        "no url",
        None,
    ]
    hosts_df = create_df(spark, [(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert collect_rows(hosts_df) == [
        ("example.com",),
        ("example.org",),
        ("m.example",),
        (None,),
        (None,),
    ]
