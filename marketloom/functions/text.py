"""Text normalization for matching spelling variants of a name."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

# No code point at or above this one decomposes into a letter and accents.
_END_OF_ACCENTED_CHARACTERS = 0x20000


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each precomposed character to its single unaccented base character."""
    accent_map = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(_END_OF_ACCENTED_CHARACTERS))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            accent_map[character] = base
    return accent_map


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name, and strip both precomposed and combining accents."""
    accent_map = _build_accent_map()
    lowered = lower(trim(name))
    unaccented = regexp_replace(
        translate(lowered, "".join(accent_map), "".join(accent_map.values())),
        r"\p{M}",
        "",
    )
    is_ascii = octet_length(name) == length(name)
    return when(is_ascii, lowered).otherwise(unaccented)
