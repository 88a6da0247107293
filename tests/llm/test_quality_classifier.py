import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm.network import fit_network, fit_temperature
from marketloom.llm.quality_classifier import score_quality, train_quality_model
from marketloom.llm.queries import quality_scores
from marketloom.llm.word_vectors import DIMENSIONS, learn_word_vectors, pooled_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_corpus,
    by_id,
    corpus,
    keeps_extra_columns,
)
from tests.support.compare import create_df

LABELS = "doc_id long, quality int"


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = (
        pq.read_table(f"{sample_dir}/labels.parquet").to_pandas().set_index("doc_id")
    )
    scores = (
        quality_scores(spark, sample_dir).toPandas().set_index("doc_id").sort_index()
    )
    held_out = labels.join(scores).query("held_out")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    labels.loc[held_out.index, "quality"] = 1 - held_out.quality
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    assert [
        row.score for row in by_id(quality_scores(spark, str(tmp_path)))
    ] == pytest.approx(list(scores.score))


def test_words_in_similar_contexts_get_similar_vectors_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    texts = [
        f"the {rng.choice(['cat', 'dog'])} eats and we {rng.choice(['run', 'walk'])} home"
        for _ in range(50)
    ]
    vectors = learn_word_vectors(corpus(spark, texts))
    cat_vec, dog_vec, run_vec = pooled_features(
        pa.array(["cat", "dog", "run"]), vectors
    )[:, :DIMENSIONS]
    assert cat_vec @ dog_vec > 0.99 > 0.6 > cat_vec @ run_vec
    assert np.array_equal(vectors, learn_word_vectors(corpus(spark, texts).coalesce(1)))

    (mixed_features,) = pooled_features(
        pa.array(["cat " * 100_000 + "run " * 100_000]), vectors
    )
    assert mixed_features[:DIMENSIONS] == pytest.approx((cat_vec + run_vec) / 2)


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 2))
    labels = (
        rng.random(6000) < np.where(features.prod(axis=1) > 0, 0.85, 0.15)
    ).astype(int)
    scores = fit_network(features[:3000], labels[:3000]).probabilities(features[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.8
    assert scores[scores > 0.5].mean() == pytest.approx(
        labels[3000:][scores > 0.5].mean(), abs=0.06
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    docs = edge_case_corpus(spark, "some plain words", "score", "quality")
    labels = create_df(
        spark,
        [(1, 1), (1, 1), (2, 1), (3, 1), (3, 0), (None, 0), (9, 0), (2, None), (2, -1)],
        LABELS,
    )
    model = train_quality_model(docs, labels)
    rows = score_quality(docs, model).collect()
    assert [row.score > 0.5 for row in rows] == [True, True, True, False, True, False]
    assert keeps_extra_columns(rows)
    assert all(
        0 <= row.score <= 1
        for row in score_quality(corpus(spark, EDGE_CASE_TEXTS), model).collect()
    )


def test_scores_are_constant_with_single_class_or_empty_training_set(spark):
    docs = corpus(spark, ["a", "b c", None])
    labels = create_df(spark, [(0, 1), (1, 1), (2, 1)], LABELS)
    single_class_model = train_quality_model(docs, labels, max_labelled_rows=2)
    assert [
        row.score for row in score_quality(docs, single_class_model).collect()
    ] == pytest.approx([0.75] * 3)
    untrained_model = train_quality_model(docs.limit(0), labels)
    assert [row.score for row in score_quality(docs, untrained_model).collect()] == [
        0.5
    ] * 3
    assert score_quality(docs.limit(0), untrained_model).collect() == []
