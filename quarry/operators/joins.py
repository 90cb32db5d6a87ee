"""Equi-joins, the tagged-input join, the either-end join and return-trip pairs.

Joins are left to Catalyst: a side is broadcast only when Spark's own size
estimate or AQE's runtime statistics put it under the broadcast threshold;
otherwise both sides shuffle on the key (sort-merge), and AQE splits skewed
partitions of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str,
          coalesce_keys: bool) -> DataFrame:
    keys = _keys(on)
    l, r = left.alias("l"), right.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    joined = l.join(r, cond, how)
    if coalesce_keys:
        key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
    elif how == "right":
        key_cols = [F.col(f"r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"l.{k}").alias(k) for k in keys]
    rest_l = [F.col(f"l.{c}").alias(c) for c in left.columns if c not in keys]
    rest_r = [F.col(f"r.{c}").alias(c if c not in left.columns else f"{c}_right")
              for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest_l, *rest_r)


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """m x n rows for a key repeated m and n times; NULL keys never match."""
    return _join(left, right, on, "inner", False)


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return _join(left, right, on, "left", False)


def right_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return _join(left, right, on, "right", False)


def full_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return _join(left, right, on, "full", True)


JOINS = {"inner": inner_join, "left": left_join, "right": right_join, "full": full_join}


def tagged_join(df: DataFrame, tag_col: str, left_tag: str, right_tag: str,
                on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables mixed in one input, told apart by ``tag_col``; other tags ignored."""
    left = df.where(F.col(tag_col) == left_tag).drop(tag_col)
    right = df.where(F.col(tag_col) == right_tag).drop(tag_col)
    return JOINS[how](left, right, on)


def either_key_join(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                    right_col: str, name: str = "vertex") -> DataFrame:
    """Rows of ``left`` whose any of ``left_cols`` equals a ``right`` key.

    Written as an equi-join on the exploded, de-duplicated ends rather than
    an OR condition (which Spark can only plan as a nested loop). A row
    matching the same key at two ends appears once for that key.
    """
    ends = F.explode(F.array_distinct(F.array(*[F.col(c) for c in left_cols])))
    exploded = left.select("*", ends.alias(name))
    keys = right.select(F.col(right_col).alias(name)).distinct()
    return exploded.join(keys, name, "inner")


def reciprocal_join(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Pairs (a, b) travelled both ways, with edge counts and the self-join size.

    The self-join of edges with reversed edges is computed without a join:
    one aggregation keyed on the unordered pair counts each direction, and
    pairs with both directions are emitted as (a, b) and (b, a). So the work
    is one shuffle of partial counts, however many parallel edges a pair has.
    """
    lo, hi = F.least(F.col(src), F.col(dst)), F.greatest(F.col(src), F.col(dst))
    counts = edges.groupBy(lo.alias("lo"), hi.alias("hi")).agg(
        F.count(F.when(F.col(src) == lo, 1)).alias("n_fwd"),
        F.count(F.when(F.col(src) == hi, 1)).alias("n_bwd"))
    both = counts.where((F.col("n_fwd") > 0) & (F.col("n_bwd") > 0))

    def row(a: str, b: str, n_ab: str, n_ba: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"),
                        F.col(n_ab).alias("n_ab"), F.col(n_ba).alias("n_ba"))
    rows = F.when(F.col("lo") == F.col("hi"), F.array(row("lo", "hi", "n_fwd", "n_fwd"))) \
            .otherwise(F.array(row("lo", "hi", "n_fwd", "n_bwd"), row("hi", "lo", "n_bwd", "n_fwd")))
    return (both.select(F.explode(rows).alias("r")).select("r.*")
                .withColumn("pairs", F.col("n_ab") * F.col("n_ba")))
