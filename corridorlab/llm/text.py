"""Column expressions on texts and word lists shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITESPACE = r"[ \t\n\x0B\f\r]+"
#: ASCII characters that are neither letters nor digits.
ASCII_NON_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; all other characters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def _split(text: Column, separator: str) -> Column:
    """Non-empty pieces between separators; an empty list for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def space_words(text: Column) -> Column:
    """Words between white space, unchanged; none for null."""
    return _split(text, WHITESPACE)


def plain_words(text: Column) -> Column:
    """Words of letters and digits (any non-ASCII character counts as a
    letter), with A-Z in lower case; none for null."""
    return _split(ascii_lower(text), ASCII_NON_WORD)


def gram_hashes(words: Column, n: int, step: int = 1) -> Column:
    """Hashes of the ``n``-word windows that start at word 0, ``step``,
    2 ``step``...; an empty list for fewer than ``n`` words.  ``words`` must
    be a column or a bound value, not an expression."""
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1), F.lit(step))
    return F.when(F.size(words) >= n, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, n)))).otherwise(
        F.array().cast("array<bigint>")
    )


def covered(starts: Column, n: int) -> Column:
    """Number of places covered by windows of ``n`` that begin at the
    ascending distinct ``starts``."""
    gaps = F.transform(starts, lambda s, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - s, F.lit(n))))
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)
