"""Document quality classifier: pooled random-indexing word vectors fed into a calibrated two-layer network.

The corpus is scanned twice, once to learn the word vectors and once to score. Document text is never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from marketloom.llm.corpus import deduplicate_by_key, text_or_empty
from marketloom.llm.network import Network, fit_network
from marketloom.llm.word_vectors import (
    FEATURE_WIDTHS,
    learn_word_vectors,
    pooled_features,
)
from marketloom.llm.words import iter_text_chunks

# Excerpts that augment each labelled text during training, as (relative position, length in characters).
# Labelled corpora contain few short texts, whose pooled vectors are far noisier than those of long ones.
_EXCERPTS = ((1 / 3, 320), (2 / 3, 80))


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: Network


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = 20_000
) -> QualityModel:
    """Train word vectors on all ``docs`` and fit the network on those with a ``quality`` label in ``labels``.

    At most ``max_labelled_rows`` labels are sampled by id hash, which bounds the data broadcast and collected.
    Labels other than 0 and 1, and labels with a null or unknown id, are ignored. If a document has several labels,
    the lowest is used. Unless both classes are present, every text gets the same score, which is 0.5 if there are
    no labels.
    """
    vectors = learn_word_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            variants = [
                chunk["text"],
                *(_extract_excerpts(chunk["text"], *excerpt) for excerpt in _EXCERPTS),
            ]
            features = np.hstack(
                [pooled_features(texts, vectors_bc.value) for texts in variants],
                dtype=np.float32,
            )
            yield chunk.drop_columns("text").append_column(
                "features", pa.array(list(features))
            )

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labelled_rows
    )
    labelled = deduplicate_by_key(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    rows = labelled.select(
        col("doc_id").cast("long"),
        col("quality").cast("int"),
        text_or_empty().alias("text"),
    )
    rows = (
        rows.mapInArrow(
            extract_features, "doc_id long, quality int, features array<float>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = rows["features"].combine_chunks().flatten().to_numpy()
    doc_features, *excerpt_features = features.reshape(
        -1, 1 + len(_EXCERPTS), sum(FEATURE_WIDTHS)
    ).swapaxes(0, 1)
    return QualityModel(
        vectors,
        fit_network(
            doc_features, rows["quality"].to_numpy(), FEATURE_WIDTHS, excerpt_features
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is of good quality, computed from its full text alone.

    Null and empty texts are scored as having no words. Rows are scored independently, regardless of their ids.
    """
    vectors_bc = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        features = np.vstack(
            [pooled_features(chunk["text"], vectors_bc.value) for chunk in chunks]
        )
        return pa.array(network.probabilities(features))

    return docs.withColumn("score", score_texts(text_or_empty()))


def _extract_excerpts(texts: pa.Array, relative_pos: float, max_chars: int) -> pa.Array:
    return pa.array(
        [
            text[int(relative_pos * max(0, len(text) - max_chars)) :][:max_chars]
            for text in texts.to_pylist()
        ]
    )
