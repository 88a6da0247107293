"""Word embeddings by random indexing (Kanerva, Kristoferson and Holst, 2000), and mean-pooled document features.

Each word has a sparse index vector of +1 and -1 entries derived from its hash. Its embedding is the sum of its
neighbours' index vectors over the whole corpus, so words in similar contexts get similar embeddings without training.

The embedding table has a fixed size regardless of the vocabulary, so it can be collected and broadcast. Each word maps
to two rows: a hash bucket for its spelling, and a row shared by all words with the same shape. The shape row gives
even out-of-vocabulary words an informative embedding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import text_or_empty
from marketloom.llm.words import (
    Words,
    enumerate_runs,
    run_starts,
    mix64,
    iter_text_chunks,
)

DIMENSIONS = 32
# Width of each document feature group: mean spelling embedding, mean shape embedding, adjacent-word similarity,
# the norms of the two means, and log word count.
FEATURE_WIDTHS = (DIMENSIONS, DIMENSIONS, 1, 1, 1, 1)

# A word shape combines the classes of the first, middle and last bytes with a length bucket.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    range(128, 256),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_LENGTH_CLASSES = (2, 4, 8, 16)
_SPELLING_ROWS = 2**15
_EMBEDDING_ROWS = _SPELLING_ROWS + _NUM_BYTE_CLASSES**3 * (len(_LENGTH_CLASSES) + 1)
_NON_ZEROS_PER_INDEX_VECTOR = 2
_POOLING_BATCH_WORDS = 2**15
# Embeddings within one language point in roughly the same direction, so similarity must decay steeply with the angle.
_SIMILARITY_SHARPNESS = 32


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build the embedding table (about 4 MB) from the full corpus. Rows are centred and have norm 1 or 0.

    Each task accumulates integer sums, so the result doesn't depend on the partitioning.
    """
    columns = [f"dimension_{dim}" for dim in range(DIMENSIONS)] + ["words"]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _sum_context_vectors(batches)
        seen_rows = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([seen_rows, *sums[seen_rows].T.copy()], ["row", *columns])

    schema = ", ".join(f"{name} long" for name in ["row", *columns])
    partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    totals = partial_sums.groupBy("row").agg(*map(F.sum, columns)).toArrow()
    rows, *sums, word_counts = (column.to_numpy() for column in totals.columns)

    vectors = np.zeros((_EMBEDDING_ROWS, DIMENSIONS), np.float32)
    if len(rows):
        sums = np.column_stack(sums)
        centred = sums / word_counts[:, None] - sums.sum(axis=0) / word_counts.sum()
        vectors[rows] = centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(
            min=1e-12
        )
    return vectors


def pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text, pooled over all its words. Texts without words get all zeros."""
    words = Words(texts)
    spelling_ids, shape_ids = _get_embedding_indices(words)
    text_indices, positions = enumerate_runs(words.counts)
    prev_spelling_ids = np.roll(spelling_ids, 1)
    sums = np.zeros((len(texts), 2 * DIMENSIONS + 1))
    for batch_start in range(0, len(text_indices), _POOLING_BATCH_WORDS):
        batch = slice(batch_start, batch_start + _POOLING_BATCH_WORDS)
        spelling_vectors = vectors[spelling_ids[batch]]
        cosines = np.einsum(
            "ij,ij->i", spelling_vectors, vectors[prev_spelling_ids[batch]]
        )
        similarity = np.exp(_SIMILARITY_SHARPNESS * (cosines - 1)) * (
            positions[batch] > 0
        )
        text_starts = run_starts(text_indices[batch])
        word_features = np.column_stack(
            [spelling_vectors, vectors[shape_ids[batch]], similarity]
        )
        sums[text_indices[batch][text_starts]] += np.add.reduceat(
            word_features, text_starts, dtype=float
        )
    means = sums / np.maximum(words.counts, 1)[:, None]
    norms = np.linalg.norm(means[:, :-1].reshape(len(texts), 2, DIMENSIONS), axis=2)
    return np.column_stack([means, norms, np.log1p(words.counts)])


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sum the context words' index vectors for each embedding row, and append the row's word count as a last column."""
    hashes = mix64(
        np.arange(1, _NON_ZEROS_PER_INDEX_VECTOR * _EMBEDDING_ROWS + 1, dtype=np.uint64)
    ).reshape(-1, _EMBEDDING_ROWS)
    index_dims = (hashes % DIMENSIONS).astype(np.int64)
    index_signs = np.where(hashes >> 63, 1.0, -1.0)
    sums = np.zeros(_EMBEDDING_ROWS * DIMENSIONS)
    counts = np.zeros(_EMBEDDING_ROWS, np.int64)
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"])
        rows = np.stack(_get_embedding_indices(words))
        counts += np.bincount(rows.ravel(), minlength=_EMBEDDING_ROWS)
        right_indices = np.flatnonzero(enumerate_runs(words.counts)[1])
        left = rows[:, right_indices - 1]
        right = rows[:, right_indices]
        # Rotate the preceding word's index vector by one dimension to encode word order.
        for target_rows, context_rows, shift in ((left, right, 0), (right, left, 1)):
            for dims, signs in zip(
                (index_dims + shift) % DIMENSIONS, index_signs, strict=True
            ):
                flat_indices = target_rows * DIMENSIONS + dims[context_rows]
                sums += np.bincount(
                    flat_indices.ravel(), signs[context_rows].ravel(), len(sums)
                )
    return np.column_stack(
        [sums.reshape(_EMBEDDING_ROWS, DIMENSIONS).astype(np.int64), counts]
    )


def _get_embedding_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's spelling and shape row indices in the embedding table."""
    byte_to_class = np.zeros(256, np.int64)
    for class_id, byte_values in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(byte_values)] = class_id
    shapes = np.digitize(words.ends - words.starts, _LENGTH_CLASSES)
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends) // 2,
        words.ends - 1,
    ):
        shapes = shapes * _NUM_BYTE_CLASSES + byte_to_class[words.data[byte_offsets]]
    return (words.hashes() % _SPELLING_ROWS).astype(np.int64), _SPELLING_ROWS + shapes
