"""Stable chart colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed dashboard colours for the two ends of a route.
SOURCE_COLOR = "#3358FF"
DESTINATION_COLOR = "#FF3F33"


def node_color(col: Column | str) -> Column:
    """'#' plus the first six hex digits of the MD5 of the value's UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("#"), F.substring(F.md5(c.cast("string")), 1, 6))
