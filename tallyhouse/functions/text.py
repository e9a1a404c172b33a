"""Text normalization for case- and accent-insensitive comparison."""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks of combining diacritical marks. Vowel signs in other scripts do not count as accents.
_ACCENT_BLOCKS = (
    (0x0300, 0x036F),
    (0x1AB0, 0x1AFF),
    (0x1DC0, 0x1DFF),
    (0x20D0, 0x20FF),
    (0xFE20, 0xFE2F),
)
_ACCENT_PATTERN = (
    "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in _ACCENT_BLOCKS) + "]"
)


@cache
def _build_accent_folding_map() -> dict[str, str]:
    """Map each precomposed lowercase letter to its base letter, and final sigma to sigma."""
    folding_map = {"ς": "σ"}
    for letter in filter(str.islower, map(chr, range(0x80, 0x2200))):
        base = re.sub(_ACCENT_PATTERN, "", unicodedata.normalize("NFD", letter))
        if len(base) == 1 and base != letter:
            folding_map[letter] = base
    return folding_map


def fold_text(text: Column) -> Column:
    """Return a comparison key that ignores case and accents, whether precomposed or combining.

    Unlike a collation, it preserves all other differences, such as the type of whitespace, and
    allows hash aggregation instead of sort aggregation.
    """
    folding_map = _build_accent_folding_map()
    lowered = F.lower(text)
    without_marks = F.regexp_replace(lowered, _ACCENT_PATTERN, "")
    folded = F.translate(
        without_marks, "".join(folding_map), "".join(folding_map.values())
    )
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, lowered).otherwise(folded)


def is_one_of(text: Column | str, *choices: str) -> Column:
    """Check whether the untrimmed text matches a choice, ignoring case; null for null input."""
    return F.lower(text).isin([choice.lower() for choice in choices])


def normalize_choice(text: Column | str, choices: Sequence[str]) -> Column:
    """Return the canonical spelling of the choice that matches the text, ignoring case, or null."""
    map_args = (
        F.lit(spelling) for choice in choices for spelling in (choice.lower(), choice)
    )
    return F.try_element_at(F.create_map(*map_args), F.lower(text))
