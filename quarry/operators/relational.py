"""Projections, filters, set operations, sorts and limits.

All operators are lazy DataFrame -> DataFrame functions; Catalyst pushes
their filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import split_words
from ..session import stored


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def project(df: DataFrame, columns: Sequence[str | Column] | None = None,
            rename: dict[str, str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Select, rename and drop columns."""
    out = df.select(*columns) if columns else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if drop:
        out = out.drop(*drop)
    return out


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed or constant columns."""
    return df.withColumns(exprs)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient casts: unreadable values become NULL instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_above(df: DataFrame, col: str, threshold: float = 3000,
                 cast: str | None = "double") -> DataFrame:
    """Rows whose (cast) value is strictly above ``threshold``; NULLs never pass."""
    value = F.col(col).try_cast(cast) if cast else F.col(col)
    return df.where(value > threshold)


def filter_equals(df: DataFrame, col: str, values) -> DataFrame:
    """Equality or membership filter."""
    if isinstance(values, (list, tuple, set, frozenset)):
        return df.where(F.col(col).isin(list(values)))
    return df.where(F.col(col) == values)


def filter_expr(df: DataFrame, predicate: str | Column) -> DataFrame:
    """SQL-text or Column predicate."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL (or NaN) in ``subset`` or any column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, value=0, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.fill(value, subset=list(subset) if subset else None)


def bin_records(df: DataFrame, bin_col: Column, where: Column | None = None,
                name: str = "bin") -> DataFrame:
    """Tag whole rows with a bin; rows whose bin is NULL (or fail ``where``) are dropped."""
    out = df.where(where) if where is not None else df
    return out.withColumn(name, bin_col).where(F.col(name).isNotNull())


def explode_tokens(df: DataFrame, col: str, sep: str = " ", name: str = "token") -> DataFrame:
    """One row per piece of ``col`` split at the literal ``sep``; empty pieces kept."""
    pieces = split_words(col) if sep == " " else F.split(F.col(col), _escape(sep), -1)
    return df.select(F.explode(pieces).alias(name))


def _escape(sep: str) -> str:
    import re
    return re.escape(sep)


def union_all(a: DataFrame, b: DataFrame, by_name: bool = False) -> DataFrame:
    """Bag union, positional by default."""
    return a.unionByName(b, allowMissingColumns=True) if by_name else a.union(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeats (NULLs compare equal)."""
    return (df.select(*cols) if cols else df).distinct()


def distinct_periods(df: DataFrame, ts: str | Column, year: int = 2018,
                     part: str = "month") -> DataFrame:
    """Distinct month (or other calendar part) numbers with rows in ``year``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    extract = {"month": F.month, "day": F.dayofmonth, "hour": F.hour, "weekday": F.dayofweek}[part]
    return df.where(F.year(t) == year).select(extract(t).alias(part)).distinct()


def sort_rows(df: DataFrame, by: Sequence[str] | None = None, ascending: bool = True) -> DataFrame:
    keys = _cols(by) if by else df.columns
    return df.orderBy(*[F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last()
                        for k in keys])


def head(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a total order, ranked 1..n.

    A global top-k: Spark plans it as a per-partition top-k plus one small
    merge, never a full sort of the table.
    """
    w = Window.orderBy(*order_by)
    return (df.orderBy(*order_by).limit(n)
              .withColumn("rank", F.row_number().over(w).cast("int")))


def rank_rows(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number every row 1..n in a total order without gathering the rows in one task.

    The rows are sorted into consecutive ranges and stored once with the number
    of their range. Ranks inside a range and the offsets of the ranges (one row
    each) both come from that stored table, so they always fit together.
    """
    ranges = stored(df.orderBy(*order_by).withColumn("__range", F.spark_partition_id()), "ranked")
    counts = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select("__range", (F.sum("__n").over(Window.orderBy("__range"))
                                       - F.col("__n")).alias("__before"))
    inside = F.row_number().over(Window.partitionBy("__range").orderBy(*order_by))
    return (ranges.withColumn("__inside", inside).join(before, "__range")
                  .withColumn(name, F.col("__before") + F.col("__inside"))
                  .drop("__range", "__inside", "__before"))


def number_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
              name: str = "position") -> DataFrame:
    """Number the rows of each key 1..n in order, however many rows one key has.

    The whole table is ranked by key and order, and each key's first rank is
    taken off. NULL is a key of its own; rows equal in ``order_by`` follow one
    another as stored.
    """
    order = [*[F.col(k).asc_nulls_first() for k in keys], *order_by, F.col("__row").asc()]
    ranked = rank_rows(df.withColumn("__row", F.monotonically_increasing_id()), order, "__rank")
    firsts = ranked.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min("__rank").alias("__first"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return ranked.join(firsts, same).select(
        *df.columns, (F.col("__rank") - F.col("__first") + 1).alias(name))


def with_next(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "next") -> DataFrame:
    """Every row with the one after it of the same key as the struct ``name``; NULL for a key's last row.

    Rows follow each other by ``order_by``, then by their other columns. The whole table is sorted into
    ranges and stored; only the first row of each range is passed on to the range before, so a key may have any
    number of rows. NULL is a key of its own.
    """
    order = [*keys, *order_by, *[c for c in df.columns if c not in keys and c not in order_by]]
    ranges = stored(df.orderBy(*order).withColumn("__range", F.spark_partition_id()), "sorted")
    row = F.struct(*order)
    firsts = ranges.groupBy("__range").agg(F.min(row).alias("__first"))
    after = firsts.select("__range", F.lead("__first").over(Window.orderBy("__range")).alias("__after"))
    inside = F.lead(row).over(Window.partitionBy("__range").orderBy(*order))
    joined = ranges.withColumn("__inside", inside).join(after, "__range").withColumn(name, F.coalesce("__inside", "__after"))
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{name}.{k}"))
    return joined.select(*df.columns, F.when(same, F.col(name)).alias(name))


# Rows that one task groups, unless the caller names another number.
TASK_ROWS = 150_000


def parts_by_key(df: DataFrame, *keys: str, rows: int | None = None, most: int | None = None) -> DataFrame:
    """Rows with equal ``keys`` in one partition, and about ``most`` of the ``rows`` (counted if not given) in each.

    Grouping by the keys then needs no other shuffle, and its memory in a task stays the same for any input size.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(1, -(-rows // (most or TASK_ROWS))), *keys)


def top_k(df: DataFrame, by: str, k: int = 10, largest: bool = True,
          tiebreak: Sequence[str] = ()) -> DataFrame:
    """Largest (or smallest) ``k`` rows of ``by``, NULLs skipped, ranked."""
    order = [F.col(by).desc() if largest else F.col(by).asc()] + [F.col(t).asc() for t in tiebreak]
    return head(df.where(F.col(by).isNotNull()), k, order)


def sorted_values_by(df: DataFrame, keys: Sequence[str], col: str, above: float | None = None,
                     numeric: bool = True, name: str = "values") -> DataFrame:
    """Per key, the ascending list of values (over ``above`` when given), repeats kept."""
    value = F.col(col) if numeric else F.col(col).cast("string")
    kept = df.where(value > above) if above is not None else df.where(value.isNotNull())
    return (kept.groupBy(*keys)
                .agg(F.sort_array(F.collect_list(value)).alias(name))
                .withColumn("n", F.size(name).cast("bigint")))
