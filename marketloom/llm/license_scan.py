"""Finding license notices by conditional compression.

A candidate block is a sentence with a cue such as "license". It is compressed once on its own and once with each
template as a raw zstandard dictionary: the more of the block a template holds, the more bytes that saves. The
templates that save the most for their length are then aligned with the block word by word. Compression can't tell
"version 2" from "version 3", or see a "not", so a license is confirmed only if no difference touches its terms.

Every text is scanned where it lies. Only those with a cue reach Python, and nothing is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    get,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from marketloom.llm.corpus import text_or_empty
from marketloom.llm.license_templates import TERMS, Template, standard_templates

# Every template must hold one of these. The pattern means the same in Java and in Python.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|permi[st]|rights\W+reserved|public\W+domain|\bcc(0|\Wby)"
)

# Words in which two notices of the same license may differ.
_STOP_WORDS = frozenset(
    "a an the this it is are was work file code content project program software library page version v "
    "terms of license licence licensed licenced released distributed published provided available made".split()
)
_NEGATIONS = frozenset("not never no nor neither longer formerly t".split())
_NEGATION_WINDOW_WORDS = 3

# A block reaches so many characters from its cue at most, however long the sentence.
_CONTEXT_WINDOW_CHARS = 400
_MAX_CANDIDATES = 8
# An unconfirmed winner is reported, for a person to read, if the block has this share of its words.
_MIN_MATCH_RATIO = 0.6

_SENTENCE_END = re.compile(r"(?<!\bv)[.!?]+[\"')\]]*\s|\n[ \t\r]*\n")
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")

# What stands between two licenses of a list, and the opening words that the later ones share with the first.
_LIST_SEPARATOR = re.compile(
    r"(?i)(\s+(international|licen[sc]e))*(\s*,|[\s/*#]+(or|and)\b)+(\s+under\b)?"
)
_LIST_PREFIX = ("licensed", "under")

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int32(),
        "end": pa.int32(),
        "saved_bytes": pa.int32(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
    }
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Add each whole text's ``notices``, the sorted ``licenses`` that are confirmed, and their strictest ``terms``.

    A notice has its ``license`` and ``terms``, whether it is ``confirmed``, its characters from ``start`` to before
    ``end``, the ``saved_bytes``, and its ``differences`` from the template. Of templates that fit equally, the first
    wins. A text without notices, also a null or empty one, gets empty arrays and null terms. Every row is scanned on
    its own, whatever its id. ``templates``, by default the standard ones, are each at most one sentence with a cue.

    "Licensed under A, B or C" gives a notice for each, and the strictest terms count even where there is a choice.
    """
    templates = list(templates or standard_templates())
    for template in templates:
        if (
            not re.search(LICENSE_KEYWORD_PATTERN, template.notice)
            or _SENTENCE_END.search(template.notice)
            or template.terms not in TERMS
        ):
            raise ValueError(
                f"The template for {template.license} must be one sentence with a cue, and known terms."
            )

    @arrow_udf(from_arrow_type(pa.list_(_NOTICE_TYPE)))
    def notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates)
        for texts in batches:
            yield pa.array(
                [list(scanner.scan(text.as_py())) for text in texts],
                pa.list_(_NOTICE_TYPE),
            )

    text = text_or_empty()
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    strictest = get(array_intersect(lit(list(reversed(TERMS))), confirmed["terms"]), 0)
    return docs.withColumn(
        "notices",
        notices(when(text.rlike(LICENSE_KEYWORD_PATTERN), text).otherwise("")),
    ).withColumns(
        {
            "licenses": sort_array(array_distinct(confirmed["license"])),
            "terms": strictest,
        }
    )


class _Alignment(NamedTuple):
    """How a template fits the words of a block from ``first`` to before ``stop``."""

    confirmed: bool
    matched_words: int
    first: int
    stop: int
    differences: list[tuple[str, str]]


class LicenseScanner:
    """Scans texts within one task."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._wordings = [
            tuple(map(_normalize_word, _WORD.findall(template.notice)))
            for template in templates
        ]
        self._alone = _build_compressor(None)
        self._given = [
            _build_compressor(_encode_words(wording)) for wording in self._wordings
        ]
        self._best_fit = lru_cache(maxsize=4096)(self._best_fit)

    def scan(self, text: str) -> Iterator[dict]:
        """The text's notices in order, as the fields of ``scan_licenses``."""
        read_until = 0
        for cue in re.finditer(LICENSE_KEYWORD_PATTERN, text):
            if cue.start() < read_until:
                continue
            notice = self._notice_at(text, cue, read_until)
            while notice:
                yield notice
                read_until = notice["end"]
                notice = (
                    self._next_in_list(text, read_until)
                    if notice["confirmed"]
                    else None
                )

    def savings(self, block: Sequence[str]) -> list[int]:
        """By how many bytes each template, as a dictionary, shrinks the compressed block."""
        data = _encode_words(block)
        alone = len(self._alone.compress(data))
        return [alone - len(compressor.compress(data)) for compressor in self._given]

    def _notice_at(
        self, text: str, cue: re.Match, earliest: int, opening: tuple[str, ...] = ()
    ) -> dict | None:
        """The notice in the cue's block. Later licenses of a list may blur it, so it is also tried without them."""
        start, end = _get_context_span(text, cue, earliest)
        words = list(_WORD.finditer(text, start, end))
        cue_word = sum(word.end() <= cue.start() for word in words)
        whole = self._notice(words, cue_word, opening)
        if whole and whole["confirmed"]:
            return whole
        cuts = (
            separator.end()
            for separator in _LIST_SEPARATOR.finditer(text, cue.end(), end)
        )
        shorter = (
            self._notice(
                [word for word in words if word.end() <= cut], cue_word, opening
            )
            for cut in cuts
        )
        return next(
            (notice for notice in shorter if notice and notice["confirmed"]), whole
        )

    def _notice(
        self, words: list[re.Match], cue_word: int, opening: tuple[str, ...]
    ) -> dict | None:
        """The notice that begins by the ``cue_word`` of ``words``, which are read as if ``opening`` stood first."""
        found = self._best_fit(
            (*opening, *(_normalize_word(word[0]) for word in words)), cue_word
        )
        if not found or found[0].stop <= len(opening):
            return None
        fit, template, saved_bytes = found
        return {
            "license": template.license,
            "terms": template.terms,
            "confirmed": fit.confirmed,
            "start": words[max(0, fit.first - len(opening))].start(),
            "end": words[fit.stop - len(opening) - 1].end(),
            "saved_bytes": saved_bytes,
            "differences": fit.differences,
        }

    def _next_in_list(self, text: str, after: int) -> dict | None:
        """The confirmed license that a comma, "and" or "or" adds to the one that ends at character ``after``."""
        separator = _LIST_SEPARATOR.match(text, after)
        notice = separator and self._notice_at(
            text, separator, separator.end(), _LIST_PREFIX
        )
        return notice if notice and notice["confirmed"] else None

    def _best_fit(
        self, block: tuple[str, ...], cue_word: int
    ) -> tuple[_Alignment, Template, int] | None:
        savings = self.savings(block)
        shares = [
            saved / len(_encode_words(wording))
            for saved, wording in zip(savings, self._wordings, strict=True)
        ]
        least_share = min(sorted(shares)[-_MAX_CANDIDATES:])
        fits = [
            (fit, template, saved)
            for template, wording, saved, share in zip(
                self._templates, self._wordings, savings, shares, strict=True
            )
            if saved > 0
            and share >= least_share
            and (fit := _align(wording, block))
            and fit.first <= cue_word
        ]
        return max(
            fits,
            key=lambda found: (found[0].confirmed, found[0].matched_words, found[2]),
            default=None,
        )


def _get_context_span(text: str, cue: re.Match, earliest: int) -> tuple[int, int]:
    """The characters of the cue's sentence, as far as they are within reach and not before ``earliest``."""
    start, end = (
        max(earliest, cue.start() - _CONTEXT_WINDOW_CHARS),
        cue.end() + _CONTEXT_WINDOW_CHARS,
    )
    start = max(
        [
            start,
            *(
                found.end()
                for found in _SENTENCE_END.finditer(text, start, cue.start())
            ),
        ]
    )
    following = _SENTENCE_END.search(text, cue.end(), end)
    return start, following.start() if following else end


def _align(wording: Sequence[str], block: Sequence[str]) -> _Alignment | None:
    """The exact differences in words between a template and the part of the block that it matches, if any."""
    steps = SequenceMatcher(None, wording, block, autojunk=False).get_opcodes()
    equal = [step[1:] for step in steps if step[0] == "equal"]
    if not equal:
        return None
    # Words of the template before the first match or after the last face as many words of the block.
    (unmatched_before, _, first, _), (_, matched_until, _, stop) = equal[0], equal[-1]
    first, stop = max(0, first - unmatched_before), min(
        len(block), stop + len(wording) - matched_until
    )
    matched_words = sum(end - start for _, _, start, end in equal)
    changes = [
        (
            wording[expected_start:expected_end],
            block[max(start, first) : min(end, stop)],
        )
        for kind, expected_start, expected_end, start, end in steps
        if kind != "equal"
    ]
    preceding = block[max(0, first - _NEGATION_WINDOW_WORDS) : first]
    changes.insert(0, ((), tuple(word for word in preceding if word in _NEGATIONS)))
    confirmed = all(
        _STOP_WORDS.issuperset(expected + found) for expected, found in changes
    )
    if not confirmed and matched_words < _MIN_MATCH_RATIO * len(wording):
        return None
    differences = [
        (" ".join(expected), " ".join(found))
        for expected, found in changes
        if expected or found
    ]
    return _Alignment(confirmed, matched_words, first, stop, differences)


def _normalize_word(word: str) -> str:
    """In lower case, and with version 3.0 as version 3."""
    return word.lower().removesuffix(".0")


def _encode_words(words: Sequence[str]) -> bytes:
    # zstandard looks for no match in the last eight bytes of a block or a dictionary.
    return f" {' '.join(words)} ".encode() + bytes(range(1, 9))


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    raw = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=6, dict_data=raw, write_dict_id=False)
