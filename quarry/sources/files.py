"""Delimited text in and out: CSV scans, raw lines, positional parsing and exports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import split_field


# CSV options that keep text exactly: quotes escaped by doubling, white space
# at either end kept, timestamps to the microsecond with their offset.
CSV_TEXT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             header: bool = True) -> DataFrame:
    """CSV scan. Without a schema every column is a string (no inference pass)."""
    reader = spark.read.option("header", header).option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV scan with type inference; costs one extra pass over the files."""
    return (spark.read.option("header", header).option("inferSchema", True)
            .option("multiLine", True).option("escape", '"').csv(path))


def read_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """One row per text line (column ``value``), header lines included."""
    df = spark.read.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def parse_delimited(lines: DataFrame, columns: Sequence[str], sep: str = ",",
                    header_token: str | None = None, col: str = "value") -> DataFrame:
    """Split positional text lines into named, trimmed string fields.

    Lines containing ``header_token`` are dropped (repeated headers in
    concatenated exports). Missing trailing fields become NULL. Quoting is not
    interpreted; use :func:`read_csv` for real CSV.
    """
    df = lines
    if header_token is not None:
        df = df.where(~F.col(col).contains(header_token))
    return df.select(*[F.trim(split_field(F.col(col), sep, i)).alias(name)
                       for i, name in enumerate(columns)])


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType | str,
              partitions: int | None = None) -> DataFrame:
    """A literal table, for lookup lists and scoring input."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> str:
    """Export as CSV for BI tools. Text with commas, quotes or line breaks is quoted."""
    (df.write.mode(mode).options(**CSV_TEXT_OPTIONS).option("header", header).csv(path))
    return path


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the schema it was written from."""
    return (spark.read.schema(schema).options(**CSV_TEXT_OPTIONS).option("header", True)
            .option("multiLine", True).csv(path))


def write_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> str:
    """Save rows as text lines, fields joined by ``sep`` (key/value text output).

    NULL is written as empty text. Inside a field, ``sep`` is written as \\t, a line feed as
    \\n, a carriage return as \\r and a backslash as two; :func:`read_fields` undoes it.
    """
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        for sign, written in (("\\", "\\\\"), (sep, "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            text = F.replace(text, F.lit(sign), F.lit(written))
        return text

    df.select(F.concat_ws(sep, *map(field, df.columns)).alias("value")).write.mode(mode).text(path)
    return path


def read_fields(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t") -> DataFrame:
    """Lines written by :func:`write_lines` as string columns; empty text is NULL."""
    def plain(field: Column) -> Column:
        # Between doubled backslashes, a single one marks a replaced sign.
        def signs(part: Column) -> Column:
            for sign, written in ((sep, "\\t"), ("\n", "\\n"), ("\r", "\\r")):
                part = F.replace(part, F.lit(written), F.lit(sign))
            return part
        return F.array_join(F.transform(F.split(field, r"\\\\"), signs), "\\")

    fields = [split_field("value", sep, i) for i in range(len(columns))]
    return spark.read.text(path).select(*[F.when(f != "", plain(f)).alias(name) for f, name in zip(fields, columns)])


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "overwrite",
                      fmt: str = "parquet") -> str:
    """Write one sub-folder per value of ``by`` so readers can prune partitions."""
    df.write.mode(mode).partitionBy(by).format(fmt).save(path)
    return path
