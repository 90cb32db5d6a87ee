"""Stream transforms. Each accepts a batch or a streaming DataFrame, so the batch
result of the same function is the oracle for the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import clean_label, parse_time


def words(lines: DataFrame, col: str = "value", name: str = "word") -> DataFrame:
    """One row per piece between single spaces; case kept, empty pieces are the word ''."""
    return lines.select(F.explode(F.split(F.col(col), " ", -1)).alias(name))


def stream_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running count per word (state grows with the vocabulary in complete mode)."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def stream_daily_counts(posts: DataFrame) -> DataFrame:
    """Rows per (publication date, cleaned type); rows without either are skipped."""
    typed = posts.select(F.to_date(parse_time("status_published")).alias("published_date"),
                         clean_label("status_type").alias("status_type"))
    return (typed.where(F.col("published_date").isNotNull() & F.col("status_type").isNotNull())
                 .groupBy("published_date", "status_type").agg(F.count(F.lit(1)).alias("n")))


def time_of_day(col: str) -> Column:
    """The text after the first space of a 'date time' string; NULL when there is none."""
    return F.get(F.split(F.col(col), " ", 2), 1)


def stream_ingest_time(df: DataFrame, name: str = "arrived_at") -> DataFrame:
    """Stamp each row with its micro-batch's processing time."""
    return df.withColumn(name, F.current_timestamp())


def stream_watermark(df: DataFrame, ts: str, delay: str = "10 seconds") -> DataFrame:
    """Bound state by event time: groups older than max(ts) - delay are final and dropped."""
    return df.withWatermark(ts, delay)


def stream_final_counts(df: DataFrame, keys: Sequence[Column | str], ts: str,
                        delay: str = "10 seconds") -> DataFrame:
    """Count per key and event time, each emitted once its event time passes the watermark."""
    return stream_watermark(df, ts, delay).groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("n"))


def stream_window_counts(df: DataFrame, ts: str, keys: Sequence[Column | str], size: str,
                         slide: str | None = None, delay: str | None = None) -> DataFrame:
    """Counts per event-time window (sliding when ``slide`` < ``size``) and key."""
    src = stream_watermark(df, ts, delay) if delay else df
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (src.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"), *keys, "n"))
