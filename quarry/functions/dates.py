"""Date and time parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_TIME_FORMAT = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(col: Column | str, fmt: str = POST_TIME_FORMAT) -> Column:
    """Text to timestamp; unreadable text gives NULL."""
    return F.try_to_timestamp(_col(col), F.lit(fmt))


def parse_month(col: Column | str) -> Column:
    """``yyyy-MM`` text to the first day of that month; unreadable gives NULL."""
    c = _col(col)
    ok = c.rlike(r"^\d{4}-\d{2}$")
    return F.when(ok, F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM"))))


def parse_day(col: Column | str, fmt: str = "dd-MM-yyyy") -> Column:
    return F.to_date(F.try_to_timestamp(_col(col), F.lit(fmt)))


def calendar_parts(col: Column | str) -> dict[str, Column]:
    """Year, month, hour and weekday (1 = Sunday) of a timestamp."""
    c = _col(col)
    return {"year": F.year(c), "month": F.month(c), "hour": F.hour(c), "weekday": F.dayofweek(c)}
