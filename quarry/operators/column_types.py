"""Types of the columns of a text table, found from the values alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_time


def readers(value: Column) -> dict[str, Column]:
    """Whether a trimmed text reads as each type, the narrowest type first."""
    return {"bigint": value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
            "double": value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
            "timestamp": parse_time(value).isNotNull()}


def column_types(table: DataFrame, least_percent: int = 95) -> DataFrame:
    """For each column of strings, the type that nearly all its values read as.

    A value is its text without spaces at either end, and null or empty text is none. The type is the
    first of bigint, double and timestamp that at least ``least_percent`` of the values read as, else string.
    Columns: column_name, type, filled (values), distinct_values, misfits (values that do not read as type).
    All columns share one pass over the table: equal values are counted first and read once.
    """
    names = table.columns
    text = F.trim("value")
    cells = table.unpivot([], names, "column_name", "value").select("column_name", F.when(text != "", text).alias("value"))
    counts = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    fits = readers(F.col("value"))
    sums = counts.groupBy("column_name").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"),
                                             *[F.sum(F.when(fit, F.col("n")).otherwise(0)).alias(kind) for kind, fit in fits.items()])
    kind = F.coalesce(*[F.when(100 * F.col(k) >= least_percent * F.col("filled"), F.lit(k)) for k in fits], F.lit("string"))
    misfits = F.coalesce(*[F.when(kind == k, F.col("filled") - F.col(k)) for k in fits], F.lit(0))
    every = table.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return every.join(sums, "column_name", "left").select(
        "column_name", kind.alias("type"), F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), misfits.cast("bigint").alias("misfits"))
