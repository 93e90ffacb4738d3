"""Column helpers.

All are compositions of built-in functions, so they stay inside whole-stage
code generation. Time helpers work on epoch seconds, which makes UTC days,
hours and months independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_text(c) -> Column:
    """Trim white space, collapse inner runs to one space, capitalise words.

    `' norvale   EAST\\t'` becomes `'Norvale East'`; null stays null.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.initcap(F.regexp_replace(trimmed, r"\s+", " "))


def nan_to_null(c) -> Column:
    """NaN becomes null; other values unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def zero_if_missing(c) -> Column:
    """Null or NaN becomes 0.0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def is_service(c, name: str) -> Column:
    """True when the service text, trimmed and case-folded, equals `name`."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.lower(trimmed) == name.lower()


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_hour(c) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / 3600) * 3600)


def utc_month(c) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def safe_ratio(num, den) -> Column:
    """num / den, null when den is null or 0 (never an ANSI error)."""
    return F.try_divide(_col(num), _col(den))
