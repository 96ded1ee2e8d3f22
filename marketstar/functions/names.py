"""Normalize and tokenize product names for matching regardless of case, accents or Unicode form."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTED_LATIN_CODE_POINTS = (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.\p{N}+)?\+?"


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to its base letter using NFD decomposition."""
    letters = (chr(code) for code in _ACCENTED_LATIN_CODE_POINTS if chr(code).islower())
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    # The Vietnamese đ has a stroke, which Unicode doesn't treat as an accent.
    return {letter: base for letter, base in base_letters.items() if base != letter} | {
        "đ": "d"
    }


_ACCENT_MAP = _build_accent_map()


def fold_case_and_accents(text: str | Column) -> Column:
    """Lowercase `text` and strip both precomposed and combining accents."""
    without_marks = F.regexp_replace(F.lower(text), r"\p{M}+", "")
    return F.translate(
        without_marks, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )


def words(text: str | Column) -> Column:
    """Split `text` into alphanumeric tokens. `6.4` is one token, and `s21+` differs from `s21`."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
