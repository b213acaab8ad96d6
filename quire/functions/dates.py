"""Calendar helpers over order dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def year_month(c: str | Column) -> Column:
    """Month label such as '2025-01'."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def as_date(value: DateLike) -> Column:
    """A date literal from a date or ISO text; today when value is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def within_dates(df: DataFrame, column: str, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Keep rows whose date lies within the optional inclusive bounds.

    Each bound given is one pushed-down filter; any bound drops NULL dates.
    With no bound the input is returned unchanged, NULL dates included.
    """
    if date_from is not None:
        df = df.where(F.col(column) >= as_date(date_from))
    if date_to is not None:
        df = df.where(F.col(column) <= as_date(date_to))
    return df


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_instant(c: str) -> Column:
    """A wall-clock time (timestamp without time zone) as the instant it names in UTC.

    Streaming watermarks need instants; reading the wall clock as UTC keeps
    hours aligned with the wall clock whatever the session time zone is.
    """
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{c}`))")


def instant_wall_clock(c: Column) -> Column:
    """The inverse of ``wall_clock_instant``: a UTC instant as a wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ))
