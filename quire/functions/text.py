"""String comparisons the way the publisher's database compares text.

The database compares names, e-mails, statuses and ISBNs ignoring case,
accents and trailing spaces. Spark expresses that as a collation, so the
comparison stays a built-in expression: it runs inside whole-stage code
generation, and joins and groupings on it hash the collation key instead of
calling Python. Values are stored as written and only collated where they are
compared, grouped or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ignores case, accents and trailing spaces; leading spaces still count.
RELAXED = "UNICODE_CI_AI_RTRIM"
# Ignores case and accents, for substring search (LIKE-style).
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relaxed(c: str | Column) -> Column:
    """The value under the database's comparison rules, for equality, grouping and joins."""
    return F.collate(_col(c), RELAXED)


def relaxed_eq(c: str | Column, value: str | Column) -> Column:
    """Equality ignoring case, accents and trailing spaces; NULL never matches."""
    other = value if isinstance(value, Column) else F.lit(value)
    return relaxed(c) == relaxed(other)


def relaxed_in(c: str | Column, values: list[str] | tuple[str, ...]) -> Column:
    """Membership in a list of texts under the relaxed comparison."""
    return relaxed(c).isin([F.collate(F.lit(v), RELAXED) for v in values])


def contains_ci(c: str | Column, text: str) -> Column:
    """Substring search ignoring case and accents, as a LIKE '%text%' filter."""
    return F.contains(F.collate(_col(c), CASE_ACCENT_INSENSITIVE), F.lit(text))


def byte_length(c: str | Column) -> Column:
    """Length of the UTF-8 encoding, in bytes (a Cyrillic letter counts 2)."""
    return F.octet_length(_col(c))


def char_length(c: str | Column) -> Column:
    """Length in Unicode characters, trailing spaces included."""
    return F.char_length(_col(c))
