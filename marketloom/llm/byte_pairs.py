"""Vectorized byte-pair encoding (BPE) of text batches within a task.

A batch's distinct pre-tokens are concatenated into one symbol array. On each pass, every pre-token merges all
occurrences of its lowest-ranked pair, and pre-tokens with no mergeable pair leave the active set. The remaining
symbols of a pre-token are its tokens.

Two ``tokenizers`` configurations are supported: plain byte-level BPE, and byte-level BPE with an end-of-word suffix,
which lowercases the text and drops whitespace.
"""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import normalizers
from tokenizers.pre_tokenizers import ByteLevel

from marketloom.llm.words import (
    get_string_buffers,
    enumerate_runs,
    lengths_to_offsets,
    run_starts,
)

# Symbol ranges: 0-255 are bytes, 256-511 are end-of-word bytes, and 512 onwards are merges in rank order.
_ENDS_WORD, _MERGED = 256, 512
_NO_MERGE = np.iinfo(np.int32).max
_UNSEEN, _LETTER, _DIGIT, _SIGN, _SPACE, _BORDER = range(6)
# Contraction suffixes that both configurations split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Latin-1 text is already NFC-normalized and lowercases identically in every Unicode version.
_BEYOND_LATIN_1 = re.compile(r"[^\x00-\xff]")

# Expected normalizer and pre-tokenizer definitions for each supported configuration.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_PREPROCESSORS_BY_WORD_SUFFIX = {
    "": (None, _BYTE_LEVEL),
    "</w>": (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _WHITESPACE_NORMALIZER,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLITTER, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
}


class Vocabulary(NamedTuple):
    """BPE lookup tables (about 1 MB): sorted merge ``pairs``, their ``ranks``, and each symbol's token id."""

    pairs: np.ndarray
    ranks: np.ndarray
    joinable_bytes: np.ndarray
    token_ids: np.ndarray
    special_tokens: dict[str, int]
    has_word_ends: bool

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE)


def read_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load the vocabulary from a ``tokenizers`` file. Raise ``ValueError`` for unsupported configurations."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    word_suffix = model.get("end_of_word_suffix") or ""
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    preprocessors = (config["normalizer"], config["pre_tokenizer"])
    if (
        model["type"] != "BPE"
        or any(unsupported)
        or preprocessors != _PREPROCESSORS_BY_WORD_SUFFIX.get(word_suffix)
    ):
        raise ValueError(
            f"{tokenizer_file} is neither a plain byte-level BPE nor one with word ends."
        )

    # The file represents printable bytes as themselves and maps the rest to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    placeholders = iter(range(256, 512))
    alphabet = [
        chr(byte if byte in printable else next(placeholders)) for byte in range(256)
    ]
    tokens = alphabet + [char + word_suffix for char in alphabet]
    symbols = {token: tokens.index(token) for token in tokens}

    pairs = []
    joinable_bytes = np.zeros((_MERGED, _MERGED), bool)
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in symbols or right not in symbols or left + right in symbols:
            raise ValueError(
                f"The merge {merge} of {tokenizer_file} does not make a new token of two earlier ones."
            )
        symbols[left + right] = len(tokens)
        tokens.append(left + right)
        pairs.append(symbols[left] << 32 | symbols[right])
        joinable_bytes[
            symbols[left[-1]], symbols[right if symbols[right] < _MERGED else right[0]]
        ] = True
    token_ids = np.array([model["vocab"][token] for token in tokens], np.uint32)
    special = {token["content"]: token["id"] for token in added_tokens}
    return Vocabulary(
        np.sort(pairs),
        np.int32(np.argsort(pairs)),
        joinable_bytes,
        token_ids,
        special,
        bool(word_suffix),
    )


def apply_bpe_merges(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> pa.LargeListArray:
    """Apply BPE merges to each non-empty sequence until none remain, and return its token ids."""
    seq_ids = np.arange(len(lengths))
    symbols = symbols.astype(np.int32)
    is_last = np.zeros(len(symbols), bool)
    is_last[lengths_to_offsets(lengths)[1:] - 1] = True
    # Merge rank of each symbol paired with the next one in its sequence.
    ranks = np.where(is_last, _NO_MERGE, vocabulary.rank(symbols, np.roll(symbols, -1)))
    results = []

    while len(seq_ids):
        starts = lengths_to_offsets(lengths)[:-1]
        min_ranks = np.minimum.reduceat(ranks, starts)
        target_ranks = np.repeat(min_ranks, lengths)
        finished = min_ranks == _NO_MERGE
        keep_mask = target_ranks != _NO_MERGE
        results.append((seq_ids[finished], lengths[finished], symbols[~keep_mask]))

        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero((ranks == target_ranks) & keep_mask)
        )
        symbols[merge_idx] = _MERGED + ranks[merge_idx]
        is_last[merge_idx] = is_last[merge_idx + 1]
        ranks[merge_idx] = _NO_MERGE
        keep_mask[merge_idx + 1] = False
        is_new = np.zeros(len(symbols), bool)
        is_new[merge_idx] = True

        seq_ids = seq_ids[~finished]
        lengths = np.add.reduceat(keep_mask, starts)[~finished]
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        ranks = ranks[keep_idx]
        is_last = is_last[keep_idx]
        is_new = is_new[keep_idx]
        changed_idx = np.flatnonzero((is_new | np.roll(is_new, -1)) & ~is_last)
        ranks[changed_idx] = vocabulary.rank(
            symbols[changed_idx], symbols[changed_idx + 1]
        )

    seq_ids, lengths, symbols = map(np.concatenate, zip(*results, strict=True))
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), vocabulary.token_ids[symbols]
    ).take(np.argsort(seq_ids))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting with the leftmost."""
    starts = run_starts(positions - np.arange(len(positions)))
    _, offset_in_run = enumerate_runs(np.diff(starts, append=len(positions)))
    return positions[offset_in_run % 2 == 0]


class BatchEncoder:
    """Encode non-empty batches of texts. Special tokens are recognized in the text but never added."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        # A separator between two parts of a batch marks either the end of a text or a special token.
        self._border_kinds = {
            token: kind for kind, token in enumerate([None, *special])
        }
        self._border_ids = [
            [],
            *([vocabulary.special_tokens[token]] for token in special),
        ]
        self._lower_case = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        id_lists, pre_tokens, text_offsets = self._merged_pre_tokens(texts)
        return np.diff(
            lengths_to_offsets(id_lists.value_lengths().to_numpy()[pre_tokens])[
                text_offsets
            ]
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        id_lists, pre_tokens, text_offsets = self._merged_pre_tokens(texts)
        ids = id_lists.take(pre_tokens)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _merged_pre_tokens(
        self, texts: list[str]
    ) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct pre-token, the batch's indices into them, and each text's pre-token offset."""
        # Text parts alternate with the special tokens that follow them. Each part ends with a one-byte separator.
        pieces = [
            piece for text in texts for piece in (*self._special.split(text), None)
        ]
        parts, separator_kinds = pieces[0::2], np.array(
            [self._border_kinds[token] for token in pieces[1::2]]
        )
        if has_word_ends := self._vocabulary.has_word_ends:
            parts = [
                self._lower_case(part) if _BEYOND_LATIN_1.search(part) else part.lower()
                for part in parts
            ]
        joined = "\0".join([*parts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        classes[np.cumsum([len(part) + 1 for part in parts]) - 1] = _BORDER

        symbols = np.frombuffer(joined.encode(), np.uint8).astype(np.uint16)
        is_char_start = symbols & 0xC0 != 0x80
        is_start = np.zeros(len(symbols), bool)
        byte_classes = classes[np.cumsum(is_char_start, dtype=np.int32) - 1]
        is_start[is_char_start] = self._begins_pre_token(code_points, classes)
        if has_word_ends:
            symbols[np.roll(is_start, -1)] += _ENDS_WORD
        # Also split between bytes that no merge can join. This shortens the sequences without changing the tokens.
        is_start[1:] |= ~self._vocabulary.joinable_bytes[symbols[:-1], symbols[1:]]
        starts = np.flatnonzero(is_start)

        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(symbols)) * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        sequences = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        data, offsets = get_string_buffers(sequences.dictionary)
        id_lists = apply_bpe_merges(
            data.view(symbols.dtype),
            np.diff(offsets) // symbols.itemsize,
            self._vocabulary,
        )

        pre_tokens = sequences.indices.to_numpy().copy()
        separators = np.flatnonzero(byte_classes[starts] == _BORDER)
        pre_tokens[separators] = len(id_lists) + separator_kinds
        if has_word_ends:
            pre_tokens[byte_classes[starts] == _SPACE] = len(id_lists)
        id_lists = pa.concat_arrays(
            [id_lists, pa.array(self._border_ids, id_lists.type)]
        )
        return id_lists, pre_tokens, np.append(0, separators[separator_kinds == 0] + 1)

    def _begins_pre_token(
        self, code_points: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of characters that start a contraction or a run of letters, digits, punctuation or whitespace.

        With an end-of-word suffix, each digit is its own pre-token. Otherwise, the last whitespace character before a
        run is split off, and is attached to that run if it is a plain space.
        """
        is_start = (classes != np.roll(classes, 1)) | (classes == _BORDER)
        if self._vocabulary.has_word_ends:
            is_start |= classes == _DIGIT
        else:
            is_visible = classes < _SPACE
            is_start |= (classes == _SPACE) & np.roll(is_visible, -1)
            is_start &= ~(is_visible & np.roll(code_points == ord(" "), 1))

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, char in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(char)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify and cache code points using ``tokenizers``, whose Unicode version may differ from Python's."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[self._classes[code_points] == _UNSEEN]):
            matches = (
                kind
                for kind, probe in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_points]
