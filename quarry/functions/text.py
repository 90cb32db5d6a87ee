"""String helpers built on Spark expressions (JVM-side, inside codegen)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_field(col: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th piece of ``col`` split at the literal ``sep``; NULL when missing."""
    return F.get(F.split(_col(col), re.escape(sep)), index)


def strip_text(col: Column | str, all_whitespace: bool = False) -> Column:
    """Trim spaces (Spark ``trim``), or every white-space character at both ends."""
    if all_whitespace:
        return F.regexp_replace(_col(col), r"^\s+|\s+$", "")
    return F.trim(_col(col))


def clean_label(col: Column | str) -> Column:
    """Trimmed, lower-cased label; an empty label is NULL."""
    v = F.lower(F.trim(_col(col)))
    return F.when(v == "", F.lit(None)).otherwise(v)


def recode(col: Column | str, mapping: dict[str, str]) -> Column:
    """Map known values to labels; anything else is NULL."""
    c = _col(col)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return expr if expr is not None else F.lit(None).cast("string")


def unique_items(col: Column | str) -> Column:
    """Array with repeated elements removed (first occurrence kept)."""
    return F.array_distinct(_col(col))


def split_words(col: Column | str) -> Column:
    """Pieces between single spaces; empty pieces are kept as ''."""
    return F.split(_col(col), " ", -1)
