"""Packing documents into as few token sequences of a fixed length as possible.

Groups of a bounded number of pieces are packed on their own, best fit first.
Bins that are nearly full are done; the others go into the next round as single
items, and meet those of other groups there, until one group holds all that is
left or a round no longer joins any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tokens import encoder

# Items that one task packs at a time.
GROUP = 50_000
# A bin with at most this share of its room free is done.
SLACK = 1 / 256

BINS = "weight int, members array<struct<id: {kind}, piece: int, start: bigint, length: int, crc: bigint>>"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, doc_id: str = "doc_id",
                 text: str = "text", end: int = 0) -> DataFrame:
    """Every document's ids with ``end`` appended, cut so that no piece exceeds ``capacity``.

    A longer document's first piece takes what full pieces leave over. Columns:
    id, piece (from 0), start (ids before it), length, crc (CRC-32 of its ids as
    little-endian 32-bit integers). A null text counts as empty.
    """
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows, pieces, starts, lengths, sums = [], [], [], [], []
                for row, ids in enumerate(encode(part.column(1).fill_null("").to_pylist())):
                    ids = memoryview(ids + last)
                    n = len(ids) // 4
                    first = n - capacity * ((n - 1) // capacity)
                    bounds = [0, *range(first, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        sums.append(zlib.crc32(ids[4 * a:4 * b]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "crc"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        cut, f"id {kind}, piece int, start bigint, length int, crc bigint")


def best_fit(weights: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest item first, into the fullest bin that has room."""
    bins = np.empty(len(weights), np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = made = 0  # bit r of free: some bin has room r
    for item in np.argsort(-weights, kind="stable").tolist():
        weight = int(weights[item])
        fits = free >> weight
        if fits:
            room = weight + (fits & -fits).bit_length() - 1
            target = waiting[room].pop()
            if not waiting[room]:
                free ^= 1 << room
        else:
            room, target, made = capacity, made, made + 1
        bins[item] = target
        if room > weight:
            waiting[room - weight].append(target)
            free |= 1 << (room - weight)
    return bins


def _pack_group(capacity: int):
    def pack(items: pa.Table) -> pa.Table:
        items = items.combine_chunks().sort_by([("weight", "descending"), ("order", "ascending")])
        weights = items.column("weight").to_numpy().astype(np.int64)
        bins = best_fit(weights, capacity)
        order = np.argsort(bins, kind="stable")
        members = pa.concat_arrays(items.column("members").chunks).take(pa.array(order))
        sizes = np.diff(members.offsets.to_numpy())
        per_bin = np.bincount(bins[order], sizes).astype(np.int64)
        return pa.table({"weight": pa.array(np.bincount(bins, weights).astype(np.int32)),
                         "members": pa.ListArray.from_arrays(
                             pa.array(np.concatenate([[0], np.cumsum(per_bin)]).astype(np.int32)),
                             members.flatten())})
    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pieces (id, piece, start, length, crc) with their sequence_id and offset.

    Every piece comes out once; a sequence's pieces lie side by side from offset
    0 and fill at most ``capacity``. Equal input gives equal bins.
    """
    kind = BINS.format(kind=pieces.schema["id"].dataType.simpleString())
    member = F.struct("id", "piece", "start", "length", "crc")
    items = stored(pieces.select(F.col("length").alias("weight"), F.array(member).alias("members")), "pieces")
    spare = int(capacity * SLACK)
    done = items.where(F.col("weight") >= capacity - spare)
    items = items.where(F.col("weight") < capacity - spare)
    count = items.count()
    while count:
        groups = ceil(count / GROUP)
        order = F.xxhash64("members")
        packed = stored(items.withColumns({"order": order, "group": F.pmod(order, F.lit(groups))})
                             .groupBy("group").applyInArrow(_pack_group(capacity), kind), "bins")
        items = packed.where(F.col("weight") < capacity - spare)
        left = items.count()
        if groups == 1 or left > 0.99 * count:
            done, count = done.unionByName(packed), 0
        else:
            done, count = done.unionByName(packed.where(F.col("weight") >= capacity - spare)), left
    bins = done.select(F.monotonically_increasing_id().alias("sequence_id"),
                       F.posexplode("members").alias("at", "m"))
    before = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return bins.select("m.*", "sequence_id",
                       F.coalesce(F.sum("m.length").over(before), F.lit(0)).cast("bigint").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Where every piece of every document lies in sequences of at most ``capacity`` tokens.

    Columns: ``doc_id``, piece, start, length, ids_crc32, sequence_id, offset.
    Documents are encoded with the vocabulary file ``tokenizer`` and end with id 0.
    Null and empty texts are one token; other columns are ignored; repeated rows
    are packed as often as they come.
    """
    packed = pack_pieces(token_pieces(docs, tokenizer, capacity, doc_id, text), capacity)
    return packed.select(F.col("id").alias(doc_id), "piece", "start", F.col("length").cast("bigint").alias("length"),
                         F.col("crc").alias("ids_crc32"), "sequence_id", "offset")
