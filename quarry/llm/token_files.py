"""Token ids as Parquet list columns that allow selective reads.

A table holds one row per document in ascending id order: its id, number of
tokens, place among the tokens of its file, and the ids themselves. The ids are
dictionary-encoded (delta-encoded where a dictionary no longer pays), row groups
and pages are small and have page indexes, so that a reader of a few documents
or of the counts alone fetches little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder

OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 end: int = 0) -> None:
    """Encode every whole text, append ``end`` and write the ids to ``path``.

    Null and empty texts are ``end`` alone; rows that repeat an id are written as
    often as they come; other columns are left out.
    """
    last = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = encoder(tokenizer).encode(part.column(2).fill_null("").to_pylist())
                counts = np.array([len(x) // 4 + 1 for x in found])
                bounds = np.concatenate([[0], np.cumsum(counts)])
                ids = np.frombuffer(b"".join(x + last for x in found), "<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(place + bounds[:-1]), pa.array(counts.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    ["doc_id", "part", "place", "n_tokens", "ids"])
                place += int(bounds[-1])

    kind = docs.schema[doc_id].dataType.simpleString()
    (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .select("doc_id", F.spark_partition_id().alias("part"), "text")
         .mapInArrow(encode, f"doc_id {kind}, part int, place bigint, n_tokens int, ids array<int>")
         .write.options(**OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with each document's start among the tokens of all documents.

    Columns: doc_id, start, n_tokens, ids; columns and rows that a query does not
    need are not read. The starts come from one sum per written part, so few rows that
    every task gets them and the ids stay where they are read.
    """
    table = spark.read.parquet(path)
    sums = table.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = sums.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    return table.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"),
                                             F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            bounds = 4 * ids.offsets.to_numpy().astype(np.int64)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        digest, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
