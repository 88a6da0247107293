import random
from collections import Counter

import pytest

import corpus_pipeline
from marketloom.llm.queries import read_table
from marketloom.sources.tables import write_table
from tests.llm.support import by_id, random_words
from tests.support.compare import create_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, selected string"
BANNER = "the same long banner stands at the top of these pages of ours"


def run(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> list[list]:
    """Run the pipeline on the given documents and labels and return each stage's output rows."""
    rows = [
        (doc_id, text, None, source, None if text is None else len(text), "x", "x")
        for doc_id, text, source in documents
    ]
    write_table(create_df(spark, rows, DOCUMENTS), str(data_dir), "documents")
    write_table(
        create_df(spark, labels, "doc_id long, quality int"), str(data_dir), "labels"
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        read_table(spark, str(data_dir / "out"), name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs[:-1])
    return list(map(by_id, stage_dfs))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 80, vocabulary=5000)) for _ in range(120)]
    texts[1] = texts[0]
    texts[3] = f"{texts[2]} and more"
    texts[4:6] = [f"{BANNER}\n{text}" for text in texts[4:6]]
    texts[6:9] = [None, "", " ".join(random_words(rng, 20_000, vocabulary=5000))]
    # Synthetic low-quality documents.
    texts += [
        " ".join(f"{word.upper()}!!" for word in random_words(rng, 80))
        for _ in range(20)
    ]
    documents = [
        (doc_id, text, None if doc_id < 10 else "small" if doc_id < 18 else "hot")
        for doc_id, text in enumerate(texts)
    ]
    documents += [documents[9], (None, texts[9], "hot")]
    labels = [
        (doc_id, int(doc_id < 120))
        for doc_id in range(140)
        if doc_id % 4 or doc_id < 10
    ]
    return run(spark, tmp_path_factory.mktemp("pipeline"), documents, labels)


def test_classifier_drops_only_low_quality_documents(stages):
    assert [row.doc_id for row in stages[0]] == [None, *range(10), *range(9, 120)]


def test_line_dedup_removes_repeated_lines_and_fully_duplicated_documents(stages):
    rows_by_id = {row.doc_id: row for row in stages[1]}
    assert [row.doc_id for row in stages[1]] == [0, *range(2, 120)]
    assert BANNER in rows_by_id[4].text and BANNER not in rows_by_id[5].text
    assert (rows_by_id[5].n_chars, rows_by_id[6].text, rows_by_id[7].text) == (
        len(rows_by_id[5].text),
        None,
        "",
    )


def test_keeps_one_document_per_near_duplicate_pair(stages):
    assert [row.doc_id for row in stages[2]] == [0, 2, *range(4, 120)]


def test_downsamples_only_largest_source(stages):
    """Sources of 26, 2 and 2 blocks get quotas of 7, 2 and 2; the largest gets two more slots before another is due."""
    assert Counter(row.source for row in stages[3]) == {None: 8, "small": 8, "hot": 36}


def test_packs_exactly_the_documents_selected_by_mixing(stages):
    assert [row.doc_id for row in stages[4] if row.piece == 0] == [
        row.doc_id for row in stages[3]
    ]
    assert all(
        len(row.token_ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in stages[4]
    )


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == [[]] * 5
