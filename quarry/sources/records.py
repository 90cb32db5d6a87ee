"""CSV records of any size of text file, read in parallel.

A line break inside quotes belongs to its record, so whether a line begins a record depends on
all quotes before it. Only their parity matters: it is found per block of a file, then
carried over the blocks (one row each), so that no task reads more than its own block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .files import CSV_TEXT_OPTIONS

BLOCK = ["file", "block"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their place, and whether a quote is open before and after them if none is when their block begins."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    odd = (F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    order = Window.partitionBy(*BLOCK).orderBy("at")
    return (lines.withColumns({"odd": odd, "line": F.row_number().over(order)})
                 .withColumn("after", F.sum("odd").over(order.rowsBetween(Window.unboundedPreceding, 0)) % 2)
                 .withColumn("before", (F.col("after") + F.col("odd")) % 2).drop("at", "odd"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row (column ``value``) per CSV record of the text files at ``path``, header lines included.

    Quotes inside a quoted field must be doubled. Records do not go on from one file to the next;
    a quote that is never closed takes the rest of its file into one record.
    """
    lines = _lines(spark, path)
    # Per block: the parity of its quotes, and the last line that begins a record, for either state at its begin.
    blocks = lines.groupBy(*BLOCK).agg(F.max_by("after", "line").alias("parity"),
                                       F.max(F.when(F.col("before") == 0, F.col("line"))).alias("last0"),
                                       F.max(F.when(F.col("before") == 1, F.col("line"))).alias("last1"))
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("open", F.coalesce(F.sum("parity").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("open") == 0, F.col("last0")).otherwise(F.col("last1"))
    blocks = blocks.withColumn("begun", F.when(last.isNotNull(), F.struct("block", last.alias("line"))))
    blocks = blocks.select(*BLOCK, "open", F.last("begun", ignorenulls=True).over(earlier).alias("begun"))

    placed = lines.join(blocks, BLOCK).withColumns({"inside": (F.col("before") + F.col("open")) % 2 == 1,
                                                    "goes_on": (F.col("after") + F.col("open")) % 2 == 1})
    whole = placed.where("not inside and not goes_on").select("value")
    here = F.last(F.when(~F.col("inside"), F.struct("block", "line")), ignorenulls=True).over(Window.partitionBy(*BLOCK).orderBy("line"))
    parts = placed.withColumn("record", F.coalesce(here, "begun")).where("inside or goes_on")
    joined = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    return whole.unionByName(joined.select(F.array_join("parts.value", "\n").alias("value")))


def fields(record: Column, most: int) -> Column:
    """The first ``most`` fields of a CSV record, as they were written; missing ones are null."""
    names = [f"c{i}" for i in range(most)]
    parsed = F.from_csv(record, ", ".join(f"{n} string" for n in names), {k: str(v) for k, v in CSV_TEXT_OPTIONS.items()} | {"multiLine": "true"})
    return F.array(*[parsed[n] for n in names])


def mixed_rows(records: DataFrame, columns: Sequence[str], tag: str = "feed") -> DataFrame:
    """Rows of several exports mixed in one text, each record led by the name of its export.

    Every export has a header record of its own, anywhere and any number of times, that names its
    fields in order. A record is a header if all its fields are different names of ``columns``. Columns that
    an export lacks are null. Records of exports without a header are left out.
    """
    split = records.select(fields(F.col("value"), len(columns) + 1).alias("all")).select(
        F.get("all", F.lit(0)).alias(tag), F.slice("all", 2, len(columns)).alias("fields"))
    names = F.array_compact("fields")
    header = (F.size(names) > 0) & (F.size(F.array_except(names, F.array(*map(F.lit, columns)))) == 0) & (
        F.size(F.array_distinct(names)) == F.size(names))
    split = split.withColumn("header", header)
    headers = split.where("header").groupBy(tag).agg(F.max("fields").alias("names"))
    return split.where("not header").join(headers, tag).select(
        tag, *[F.get("fields", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in columns])
