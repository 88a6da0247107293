"""Deduplicate passages using seed-and-extend matching.

*Seed.* In each window of ``min_words`` words, winnowing selects the n-gram with the smallest hash as the anchor.
Identical windows select the same anchor, so no duplicate is missed. Adjacent windows usually share an anchor, so
only one word in seven yields a seed. A seed's span covers all the windows that selected it.

*Join.* Seeds are joined on their anchor. Most anchors occur only once, and their seeds are discarded.

*Extend.* Matches are extended left and right from the anchor. All occurrences of an anchor are processed together
rather than pairwise, so a passage in a million documents costs a million rows. If all occurrences are identical
over their full span, that span is the match. Otherwise the texts are read again, each occurrence is extended to
every ``min_words`` window in its span, and occurrences with identical extensions are matched.

*Chain.* Overlapping or adjacent matches that have an earlier occurrence are merged into maximal repeats.

Passages are compared using 128 hash bits: 64 for the anchor and 64 for its extension.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    regexp_extract_all,
    size,
    struct,
    when,
)

from marketloom.llm.corpus import (
    WORD,
    attach_spans,
    select_id_and_text,
    merge_spans,
    deduplicate_by_key,
    total_span_length,
    stored_steps,
    remove_spans,
)
from marketloom.llm.words import (
    PhraseHasher,
    Words,
    enumerate_runs,
    run_starts,
    iter_text_chunks,
)
from marketloom.operators.joins import lookup_join
from marketloom.sources.scratch import materialize

# Each row is an anchor at word index ``place`` in its document, extended to the span [``start``, ``end``) with hash
# ``extension``. ``again`` is true if the same words occur earlier in the same document.
_MATCH_SCHEMA = "doc_id long, anchor long, place int, start int, end int, extension long, again boolean"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove the spans found by ``repeated_passages`` from each document and record them in ``removed_passages``.

    ``n_removed`` is the number of words removed. Remaining words keep their trailing whitespace. Text without
    duplicates is unchanged, fully duplicated text becomes empty, and null stays null. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep only the row with the greatest text.
    """
    docs = deduplicate_by_key(docs)
    annotated = attach_spans(
        docs, _find_repeated_passages(docs, min_words, anchor_words), "removed_passages"
    )
    passages = col("removed_passages")
    words_with_whitespace = regexp_extract_all("text", lit(rf"\s*{WORD}\s*"), 0)
    cleaned = when(
        size(passages) > 0, concat_ws("", remove_spans(words_with_whitespace, passages))
    )
    return annotated.withColumns(
        {
            "text": cleaned.otherwise(col("text")),
            "n_removed": total_span_length(passages),
        }
    )


def repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return the maximal spans covered by windows of ``min_words`` words that also occur earlier.

    An earlier occurrence is in a document with a smaller id, or starts earlier in the same document. Each row has
    ``doc_id``, the word indices ``start`` (0-based) and ``end`` (exclusive), and ``first_doc_id``, the earliest
    document containing part of the passage. ``anchor_words`` only affects performance: short anchors produce more
    chance matches, and long anchors produce more seeds.
    """
    return _find_repeated_passages(deduplicate_by_key(docs), min_words, anchor_words)


def _find_repeated_passages(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words.")
    texts = select_id_and_text(docs)
    size_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    occurrence_aggs = [
        count("*").alias("occurrences"),
        F.min("doc_id").alias("first_doc_id"),
    ]
    is_repeated = col("occurrences") > 1

    with stored_steps(docs.sparkSession, "passages") as store:
        seeds = store(
            texts.mapInArrow(partial(_generate_seeds, **size_kwargs), _MATCH_SCHEMA),
            "seeds",
        )
        is_full_match = (F.min("extension") == F.max("extension")).alias("agreed")
        anchors = store(
            seeds.groupBy("anchor")
            .agg(*occurrence_aggs, is_full_match)
            .filter(is_repeated),
            "anchors",
        )
        candidates = lookup_join(
            seeds, anchors, "anchor", "inner", salt_by=["doc_id", "start"]
        )
        candidates = store(candidates.drop("anchor", "extension", "occurrences"), "met")

        unresolved = candidates.filter(~col("agreed")).groupBy("doc_id")
        unresolved = texts.join(
            unresolved.agg(
                collect_list(struct("place", "start", "end")).alias("seeds")
            ),
            "doc_id",
        )
        extensions = store(
            unresolved.mapInArrow(partial(_extend_seeds, **size_kwargs), _MATCH_SCHEMA),
            "extensions",
        )
        repeated = store(
            extensions.groupBy("anchor", "extension")
            .agg(*occurrence_aggs)
            .filter(is_repeated),
            "alike",
        )
        partial_matches = lookup_join(
            extensions,
            repeated,
            ["anchor", "extension"],
            "inner",
            salt_by=["doc_id", "start"],
        )

        matches = candidates.filter("agreed").unionByName(
            partial_matches, allowMissingColumns=True
        )
        duplicates = matches.filter(
            (col("doc_id") > col("first_doc_id")) | col("again")
        )
        return materialize(
            merge_spans(duplicates, F.min("first_doc_id").alias("first_doc_id")),
            "repeated_passages",
        )


def _generate_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors selected by winnowing, each extended to its full span."""
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"])
        rows, positions = enumerate_runs(np.maximum(words.counts - min_words + 1, 0))
        if not len(rows):
            continue
        window_starts = words.offsets[rows] + positions
        hasher = PhraseHasher(words)
        ngram_starts = np.arange(len(words.starts) - anchor_words + 1)
        anchors = _winnow(
            hasher(ngram_starts, ngram_starts + anchor_words),
            min_words - anchor_words + 1,
        )[window_starts]
        first_window = run_starts(anchors)
        last_window = np.append(first_window[1:], len(anchors)) - 1
        spans = (window_starts[first_window], window_starts[last_window] + min_words)
        yield _build_match_batch(
            chunk,
            words,
            hasher,
            rows[first_window],
            anchors[first_window],
            anchor_words,
            *spans,
        )


def _winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima & 0xFFFFFFFF


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend each of a document's ``seeds`` to every window of ``min_words`` words within the seed's span."""
    for chunk in iter_text_chunks(batches):
        words = Words(chunk["text"])
        rows, _ = enumerate_runs(chunk["seeds"].value_lengths().to_numpy())
        positions, starts, ends = (
            field.to_numpy() for field in chunk["seeds"].flatten().flatten()
        )
        seed_indices, shifts = enumerate_runs(ends - starts - min_words + 1)
        left_lengths = (positions - starts)[seed_indices] - shifts
        right_lengths = min_words - anchor_words - left_lengths
        anchors = (words.offsets[rows] + positions)[seed_indices]
        spans = (anchors - left_lengths, anchors + anchor_words + right_lengths)
        yield _build_match_batch(
            chunk,
            words,
            PhraseHasher(words),
            rows[seed_indices],
            anchors,
            anchor_words,
            *spans,
        )


def _build_match_batch(
    chunk: pa.RecordBatch,
    words: Words,
    hasher: PhraseHasher,
    rows: np.ndarray,
    anchors: np.ndarray,
    anchor_words: int,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build a ``_MATCH_SCHEMA`` record batch from chunk-relative word indices."""
    extension_hashes = hasher(starts, ends)
    order = np.lexsort((starts, extension_hashes))
    is_repeat_in_doc = np.zeros(len(rows), bool)
    is_repeat_in_doc[order[1:]] = (np.diff(extension_hashes[order]) == 0) & (
        np.diff(rows[order]) == 0
    )
    doc_offsets = words.offsets[rows]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "anchor": hasher(anchors, anchors + anchor_words),
            "place": (anchors - doc_offsets).astype(np.int32),
            "start": (starts - doc_offsets).astype(np.int32),
            "end": (ends - doc_offsets).astype(np.int32),
            "extension": extension_hashes,
            "again": is_repeat_in_doc,
        }
    )
