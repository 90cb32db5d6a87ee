"""The caller's own per-row, per-row-to-many and per-group functions.

These take plain pandas functions and run them Arrow-batched in Python
workers: a scalar pandas UDF per column batch, ``mapInPandas`` per partition
batch, and ``applyInPandas`` per key group. The library's own operators use
native expressions instead; these are for logic that has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def map_values(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               name: str | None = None) -> DataFrame:
    """Apply ``fn`` to batches of one column (``map`` / ``mapValues``)."""
    udf = pandas_udf(fn, return_type)
    return df.withColumn(name or col, udf(F.col(col)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to batches of rows; each batch may yield any number of rows (``flatMap``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Apply ``fn`` to all rows of each key (a reducer).

    One group is handed to one Python worker whole, so pre-aggregate natively
    first when a key can be large (see :func:`combine_then_reduce`).
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def combine_then_reduce(df: DataFrame, keys: Sequence[str], combine_on: Sequence[str],
                        fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Count rows per (keys, combine_on) natively (map-side), then reduce per key.

    The group handed to ``fn`` holds one row per distinct ``combine_on`` value
    with its count in ``n``, so a hot key costs its distinct values, not its rows.
    """
    combined = df.groupBy(*keys, *combine_on).agg(F.count(F.lit(1)).alias("n"))
    return reduce_groups(combined, keys, fn, schema)
