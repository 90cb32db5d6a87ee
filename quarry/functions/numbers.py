"""Lenient numeric parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(col: Column | str) -> Column:
    """Exported count text to bigint: trimmed, thousands separators removed.

    Blank, ``NaN`` or any other unreadable text gives NULL.
    """
    return F.regexp_replace(F.trim(_col(col)), ",", "").try_cast("bigint")


def count_unreadable(col: Column | str) -> Column:
    """True when a count is present and non-blank but cannot be read."""
    raw = F.trim(_col(col))
    return raw.isNotNull() & (raw != "") & parse_count(col).isNull()


def parse_whole_number(col: Column | str) -> Column:
    """Trimmed text read as a number and kept only if whole: '4.0' -> 4, 'five' -> NULL."""
    text = F.trim(_col(col))
    # The cast alone would also take a type suffix, as in '5d'.
    d = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.when(d.isNotNull() & ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 2**31),
                  d.cast("int"))


def cast_lenient(col: Column | str, type_name: str) -> Column:
    """Cast that yields NULL on bad input instead of failing (ANSI-safe)."""
    return _col(col).try_cast(type_name)


def round_to(col: Column | str, digits: int = 2) -> Column:
    """Round half to even."""
    return F.bround(_col(col), digits)
