"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius of each other.

Every word and every pair of neighbouring words votes with its hash on each bit of the
fingerprint, repeated ones with more weight. Texts that share most terms get
fingerprints that differ in few bits.

Fingerprints within a radius of r differ in at most r of r + 1 blocks of their digits. So there is
one table per block, led by that block, and close fingerprints meet in at least one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from .shingles import BASE, mix, word_hashes

WORDS = 4  # of 64 bits each
BITS, DIGITS = 64 * WORDS, 16 * WORDS
# Texts whose words are held at once, terms whose votes are counted at once, and fingerprints compared at once.
TEXTS = 200
TERMS = 8192
BLOCK = 20_000


def text_fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of four 64-bit numbers per text. Null counts as empty; texts without words have zeros."""
    words, bounds = word_hashes(texts)
    lanes = np.arange(1, WORDS + 1, dtype=np.uint64) * np.uint64(BASE)
    out = np.zeros((len(texts), WORDS), np.uint64)
    for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
        single = words[a:b]
        terms, counts = np.unique(np.concatenate([single, mix(single[:-1] * np.uint64(3) + single[1:])]), return_counts=True)
        # Whole weights keep the sums exact, so that equal texts have equal fingerprints.
        weights = np.rint(8 + 8 * np.log(counts)).astype(np.float32)
        votes = np.zeros(BITS, np.int64)
        for at in range(0, len(terms), TERMS):
            bits = np.unpackbits(mix(terms[at:at + TERMS, None] + lanes).view(np.uint8), axis=1)
            votes += (weights[at:at + TERMS] @ bits.astype(np.float32)).astype(np.int64)
        out[row] = np.packbits(2 * votes > int(weights.sum(dtype=np.float64))).view(np.uint64)
    return out


@F.arrow_udf(T.ArrayType(T.LongType()))
def fingerprint(texts: pa.Array) -> pa.Array:
    """A column's texts as fingerprints of four 64-bit numbers."""
    bounds = np.arange(len(texts) + 1, dtype=np.int32) * WORDS
    prints = [np.zeros((0, WORDS), np.uint64), *(text_fingerprints(texts.slice(at, TEXTS)) for at in range(0, len(texts), TEXTS))]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(prints).view(np.int64).ravel()))


def digits(prints: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal ones, near 0.5 for unrelated texts."""
    differing = F.aggregate(F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    return 1 - differing / F.lit(float(BITS))


def _blocks(radius: int) -> list[tuple[int, int]]:
    """First digit and end of each block."""
    cuts = [DIGITS * k // (radius + 1) for k in range(radius + 2)]
    return list(zip(cuts, cuts[1:]))


def _compare(radius: int):
    """Per fingerprint the documents of others within the radius, for all lists in one bucket."""
    blocks = _blocks(radius)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("table", "ascending"), ("lead", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
        table, copies, part, low, high = (rows.column(c).to_numpy() for c in ("table", "copies", "part", "low", "high"))
        lead = rows.column("lead").combine_chunks().dictionary_encode().indices.to_numpy()
        text = np.frombuffer("".join(rows.column("digits").to_pylist()).encode(), np.uint8).reshape(-1, DIGITS)
        value = np.frombuffer(bytes.fromhex(text.tobytes().decode()), np.uint64).reshape(-1, WORDS)
        new = np.zeros(len(table), bool)
        for column in (table, lead, low, high):
            new |= np.diff(column, prepend=-1) != 0
        edges = np.append(np.flatnonzero(new), len(table))
        close = np.zeros(len(table), np.int64)
        for a, b in zip(edges, edges[1:]):
            left, right = (np.arange(a, b),) * 2 if low[a] == high[a] else (a + np.flatnonzero(part[a:b] == side[a]) for side in (low, high))
            for at in range(0, len(left), 500):
                some = left[at:at + 500]
                apart = sum(np.bitwise_count(value[some, None, w] ^ value[None, right, w]).astype(np.int16) for w in range(WORDS))
                i, j = np.nonzero(apart <= radius)
                i, j = some[i], right[j]
                if left is right:
                    i, j = i[i < j], j[i < j]
                # A pair counts in the first table where it meets.
                for first, end in blocks[:table[a]]:
                    apart = (text[i, first:end] != text[j, first:end]).any(axis=1)
                    i, j = i[apart], j[apart]
                np.add.at(close, i, copies[j])
                np.add.at(close, j, copies[i])
        found = np.flatnonzero(close)
        return pa.table({"digits": rows.column("digits").take(pa.array(found)), "close": pa.array(close[found])})
    return compare


def close_fingerprints(prints: DataFrame, radius: int = 7, column: str = "fingerprint") -> DataFrame:
    """For each distinct fingerprint, how many others have at most ``radius`` different bits.

    ``column`` holds 64 hexadecimal digits per document. Columns: ``column``; copies, documents with
    that fingerprint; n_close, documents with another one within the radius. Rows without one are left out.
    Equal fingerprints are compared once, and crowded tables in pairs of parts.
    """
    distinct = stored(prints.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("digits")).agg(
        F.count(F.lit(1)).alias("copies")), "fingerprints")
    leads = [F.struct(F.lit(k).alias("table"), F.substring("digits", a + 1, b - a).alias("lead")) for k, (a, b) in enumerate(_blocks(radius))]
    entries = distinct.select("digits", "copies", F.explode(F.array(*leads)).alias("at")).select("digits", "copies", "at.*")
    lists = stored(entries.groupBy("table", "lead").agg(F.count(F.lit(1)).alias("count")).where("count > 1").select(
        "table", "lead", "count", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")), "lists")
    buckets = max(1, (lists.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0) // BLOCK)
    units = (entries.join(lists, ["table", "lead"])
                    .withColumn("part", F.pmod(F.xxhash64("digits"), F.col("parts")).cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                    .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
                    .withColumn("bucket", F.pmod(F.xxhash64("table", "lead", "low", "high"), F.lit(buckets))))
    found = units.select("bucket", "digits", "copies", "table", "lead", "part", "low", "high").groupBy("bucket").applyInArrow(
        _compare(radius), "digits string, close bigint").groupBy("digits").agg(F.sum("close").alias("close"))
    return distinct.join(found, "digits", "left").select(
        F.col("digits").alias(column), "copies", F.coalesce("close", F.lit(0)).alias("n_close"))
