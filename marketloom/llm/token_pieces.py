"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.llm.byte_pairs import BatchEncoder, Vocabulary, read_vocabulary
from marketloom.llm.corpus import select_id_and_text, deduplicate_by_key
from marketloom.llm.words import enumerate_runs, lengths_to_offsets, iter_text_chunks

ID_BYTES = 4


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """BPE-encode each text with ``tokenizer_file``, append ``eos_id``, and split every ``max_tokens`` tokens.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (little-endian uint32). A null or empty text yields one piece containing only ``eos_id``. Rows with
    a null ``doc_id`` are dropped, and duplicate ids keep only the row with the greatest text. Only the vocabulary
    is broadcast, and texts are encoded within their existing partitions.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive.")
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(read_vocabulary(tokenizer_file))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(Vocabulary(*vocabulary_bc.value))
        for chunk in iter_text_chunks(batches):
            token_ids, offsets = encoder.encode(chunk["text"].to_pylist())
            yield _split_into_pieces(
                chunk["doc_id"],
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = select_id_and_text(deduplicate_by_key(docs))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    rows, piece_indices = enumerate_runs(-(-doc_lengths // max_tokens))
    starts = piece_indices * max_tokens
    lengths = np.minimum(doc_lengths[rows] - starts, max_tokens)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_BYTES),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(rows), buffers
            ).cast(pa.binary()),
        }
    )
