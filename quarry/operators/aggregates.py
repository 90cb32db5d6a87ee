"""Keyed and global aggregations.

Everything here is a built-in aggregate, so Spark combines partial results
map-side before the shuffle (the combiner the MapReduce jobs lacked). A hot
key therefore costs one partial row per input partition, not one row per
input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_rows(df: DataFrame, col: str | None = None) -> DataFrame:
    """Row count, or the non-NULL count of ``col``."""
    return df.agg((F.count(col) if col else F.count(F.lit(1))).alias("n"))


def count_distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct count of columns (NULLs skipped), or of whole rows (NULLs equal)."""
    if cols:
        return df.agg(F.count_distinct(*[F.col(c) for c in cols]).alias("n"))
    return df.distinct().agg(F.count(F.lit(1)).alias("n"))


def first_last(df: DataFrame, col: str, order_by: Sequence[str]) -> DataFrame:
    """Value of ``col`` at the smallest and the largest ``order_by`` tuple."""
    key = F.struct(*[F.col(c) for c in order_by])
    kept = df.where(F.col(order_by[0]).isNotNull())
    return kept.agg(F.min_by(col, key).alias("first"), F.max_by(col, key).alias("last"))


def min_max(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def total(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.sum(col).alias("sum"))


def total_distinct(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.sum_distinct(F.col(col)).alias("sum_distinct"))


def mean(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.avg(col).alias("mean"))


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per simple or composite key (NULL is a key of its own)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def count_by_value(df: DataFrame, name: str = "n") -> DataFrame:
    """Frequency of each whole record."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys: str | Sequence[str], col: str, digits: int = 2,
            name: str = "mean") -> DataFrame:
    """Mean per key rounded half-even; NULL values are skipped, all-NULL keys absent."""
    kept = df.where(F.col(col).isNotNull())
    for k in _cols(keys):
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(*_cols(keys)).agg(F.bround(F.avg(col), digits).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str = "sum") -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(*_cols(keys)).agg(F.sum(col).alias(name))


def sum_count_by(df: DataFrame, keys: str | Sequence[str], col: str,
                 sum_name: str = "sum", count_name: str = "n") -> DataFrame:
    """(sum, count) per key in one pass, NULL values skipped."""
    return (df.where(F.col(col).isNotNull()).groupBy(*_cols(keys))
              .agg(F.sum(col).alias(sum_name), F.count(F.lit(1)).alias(count_name)))


def collect_by(df: DataFrame, keys: str | Sequence[str], col: str,
               order_by: Sequence[str] = (), name: str = "items",
               keep_empty: bool = False) -> DataFrame:
    """Per key, every non-NULL value in one list ordered by ``order_by`` then value.

    Repeats are kept. Keys whose values are all NULL get an empty list when
    ``keep_empty``, else no row. The list of one key is a single value, so it
    must fit in a task's memory.
    """
    entry = F.struct(*[F.col(c) for c in order_by], F.col(col).alias("__v"))
    rows = df if keep_empty else df.where(F.col(col).isNotNull())
    return (rows.groupBy(*_cols(keys))
                .agg(F.sort_array(F.collect_list(F.when(F.col(col).isNotNull(), entry)))
                      .alias("__l"))
                .select(*_cols(keys), F.col("__l.__v").alias(name))
                .withColumn("n", F.size(name).cast("bigint")))


def inverted_index(df: DataFrame, term: str, posting: str, name: str = "postings") -> DataFrame:
    """Term -> sorted list of postings, duplicates kept, with their number."""
    return collect_by(df, term, posting, name=name, keep_empty=True)


def token_count(df: DataFrame, col: str, sep: str = " ", name: str = "word") -> DataFrame:
    """Occurrences of each token; empty pieces count as the token ''."""
    from .relational import explode_tokens
    return count_by(explode_tokens(df, col, sep, name=name), name)


def most_frequent_by(df: DataFrame, keys: str | Sequence[str], category: str,
                     allowed: Sequence[str] | None = None) -> DataFrame:
    """Commonest category per key; equal counts go to the greater category text."""
    kept = df.where(F.col(category).isNotNull())
    for k in _cols(keys):
        kept = kept.where(F.col(k).isNotNull())
    if allowed is not None:
        kept = kept.where(F.col(category).isin(list(allowed)))
    counts = count_by(kept, [*_cols(keys), category])
    best = F.max(F.struct(F.col("n"), F.col(category))).alias("__best")
    return (counts.groupBy(*_cols(keys)).agg(best)
                  .select(*_cols(keys), F.col(f"__best.{category}").alias(category),
                          F.col("__best.n").alias("n")))


def top_n_by(df: DataFrame, keys: str | Sequence[str], category: str, n: int = 2) -> DataFrame:
    """The ``n`` commonest categories per key, cut at exactly ``n``.

    Counts first (partial aggregation), then a ranking window over the small
    count table; equal counts go to the greater category text.
    """
    kept = df.where(F.col(category).isNotNull())
    for k in _cols(keys):
        kept = kept.where(F.col(k).isNotNull())
    counts = count_by(kept, [*_cols(keys), category])
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col("n").desc(), F.col(category).desc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= n)
                  .select(*_cols(keys), "rank", category, "n"))


def extreme_records(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Smallest and largest record compared as tuples, as two rows (which = min/max)."""
    rec = F.struct(*[F.col(c) for c in cols])
    agg = df.agg(F.min(rec).alias("min"), F.max(rec).alias("max"))
    return (agg.select(F.explode(F.array(
                F.struct(F.lit("min").alias("which"), F.col("min").alias("r")),
                F.struct(F.lit("max").alias("which"), F.col("max").alias("r")))).alias("e"))
               .select("e.which", *[F.col(f"e.r.{c}").alias(c) for c in cols]))


def latest_by_key(df: DataFrame, keys: Sequence[str], col: str,
                  order_by: Sequence[str]) -> DataFrame:
    """The value at the greatest ``order_by`` tuple per key (last write wins)."""
    order = F.struct(*[F.col(c) for c in order_by])
    return df.groupBy(*keys).agg(F.max_by(F.col(col), order).alias(col))


def lookup(df: DataFrame, key_col: str, key, cols: Sequence[str]) -> DataFrame:
    """Every row of one key, repeats kept."""
    return df.where(F.col(key_col) == key).select(*cols)


def _utc_wall_clock(df: DataFrame, ts: str) -> Column:
    """``ts`` shifted so calendar functions read its UTC wall clock, whatever the session zone."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(F.col(ts), zone)


def usage_by_hour(df: DataFrame, ts: str) -> DataFrame:
    """Rows per hour of day (0-23, UTC)."""
    return count_by(df.select(F.hour(_utc_wall_clock(df, ts)).alias("hour")), "hour")


def usage_by_weekday(df: DataFrame, ts: str) -> DataFrame:
    """Rows per day of week in UTC, 1 = Sunday to 7 = Saturday."""
    return count_by(df.select(F.dayofweek(_utc_wall_clock(df, ts)).alias("weekday")), "weekday")
