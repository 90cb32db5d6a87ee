"""Groups of near-duplicate documents by a Jaccard join on word shingles.

Every document's shingles are put in one global order, rare ones first. Two
sets that overlap enough then share some of their first shingles, so only
documents that meet there are compared. A document whose first shingles are
common would meet many others; its prefix is lengthened, and it must then share
correspondingly more shingles before it is compared. The length is chosen per
document by the estimated cost of its candidates.

Large groups of near copies are not paired out. Each document is first
compared with the most typical member of every list that it is in, the one whose
shingles are the commonest; what that links is one group, and later only documents of different groups are paired.

Before a text moves, a pair must pass an exact bound: every document has a row of bits that each
of its shingles turns over, and where two rows differ, some shingle is not shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import stored
from .shingles import mix, shingle_sets

# Counters of the frequency sketch; each is 8 bytes in every Python worker.
SKETCH = 1 << 18
SLICES = 16
# Bits that a document's shingles turn over.
FLIPS = 2048
BRIEF = 8
# Most shared shingles asked for, and what one comparison costs in list entries.
DEPTH = 4
COMPARISON = 20


def _sketch(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many documents have a shingle in each of ``SKETCH`` hashed buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH, np.uint32)
        for batch in batches:
            for found in shingle_sets(batch.column(0), words):
                np.add.at(total, (found % np.uint64(SKETCH)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()),
             pa.array([p.tobytes() for p in np.split(total, SLICES)], pa.binary())], ["slice", "counts"])

    def add(key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SKETCH // SLICES, np.int64)
        for batch in rows:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_py(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    kind = "slice int, counts binary"
    parts = (docs.select(text).mapInArrow(count, kind).groupBy("slice").applyInArrow(add, kind)
                 .orderBy("slice").collect())
    return np.concatenate([np.frombuffer(p["counts"], np.int64) for p in parts] or [np.zeros(SKETCH, np.int64)])


def overlap(a: int, b: int, percent: int) -> int:
    """Fewest shingles that sets of ``a`` and ``b`` share at this similarity."""
    return -(-percent * (a + b) // (100 + percent))


def matches_needed(others: np.ndarray, shortest: int, most: int) -> int:
    """How many shared shingles to ask for, by the cost of the prefix that this needs.

    ``others`` holds, in global order, how many other documents have each
    shingle. Asking for ``m`` reads the lists of ``shortest + m - 1`` shingles,
    and leaves at most an ``m``-th of their entries as candidates.
    """
    if most <= 1:
        return 1
    read = np.cumsum(others[:shortest + most - 1])[shortest - 1:]
    m = np.arange(1, len(read) + 1)
    return int(np.argmin(read + m + COMPARISON * read / m)) + 1


def flips(shingles: np.ndarray) -> np.ndarray:
    """``FLIPS`` bits, each telling whether an odd number of the shingles falls on it, as 64-bit numbers."""
    places = (mix(shingles) % np.uint64(FLIPS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=FLIPS).astype(np.uint8) & 1).view(np.int64)


def _most_shared(numbers: int) -> str:
    """As below, from flips laid over each other in so many 64-bit numbers (column ``brief``)."""
    return "(a.size + b.size - " + " - ".join(f"bit_count(a.brief[{i}] ^ b.brief[{i}])" for i in range(numbers)) + ") / 2"


# Two sets share no more than half of what remains of their sizes when the bits that differ are taken off.
MOST_SHARED = "(a.size + b.size - aggregate(zip_with(a.flips, b.flips, (x, y) -> bit_count(x ^ y)), 0, (n, x) -> n + x)) / 2"


def _prefixes(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: set size, fingerprint and flips, how common its shingles are, matches to ask for, first shingles."""
    sketch = _sketch(docs, text, words)
    usual = int(np.median(sketch))
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            sizes, keys, usuals, asked, firsts, bits = [], [], [], [], [], [np.zeros(0, np.int64)]
            for found in shingle_sets(batch.column(1), words):
                n = len(found)
                common = counts[(found % np.uint64(SKETCH)).astype(np.int64)]
                order = np.lexsort((found, common))
                least = overlap(n, -(-percent * n // 100), percent) if n else 0
                need = matches_needed(np.maximum(common[order] - usual, 0), n - least + 1,
                                      min(DEPTH, least)) if n else 1
                keep = max(n - least + need, n - overlap(n, n, percent) + DEPTH)
                sizes.append(n)
                # In hundredths, as small whole numbers take little room in every list.
                usuals.append(round(100 * np.log1p(common).mean()) if n else 0)
                keys.append(mix(found).sum(dtype=np.uint64).tobytes()
                            + mix(found ^ np.uint64(words)).sum(dtype=np.uint64).tobytes())
                asked.append(need)
                firsts.append(found[order[:keep]].view(np.int64))
                bits.append(flips(found))
            lengths = np.cumsum([0, *map(len, firsts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(keys, pa.binary()),
                 pa.array(usuals, pa.int32()), pa.array(asked, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()),
                                          pa.array(np.concatenate([np.zeros(0, np.int64), *firsts]))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * (FLIPS // 64)), pa.array(np.concatenate(bits)))],
                ["id", "size", "key", "common", "asked", "first", "flips"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return stored(docs.select(F.col(doc_id).alias("id"), text).mapInArrow(
        profile, f"id {kind}, size int, key binary, common int, asked int, first array<bigint>, flips array<bigint>"), "prefixes")


def _possible(pairs: DataFrame, sets: DataFrame, needed: str) -> DataFrame:
    """The pairs (a, b) whose sets may share as many shingles as a link needs."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    bits = stored(sets.join(members, "id", "left_semi").select("id", "size", "flips").dropDuplicates(["id"]), "bits")
    return (pairs.select(F.col("a").alias("x"), F.col("b").alias("y")).join(bits.alias("a"), F.expr("x = a.id"))
                 .join(bits.alias("b"), F.expr("y = b.id")).where(f"{MOST_SHARED} >= {needed}")
                 .select(F.col("x").alias("a"), F.col("y").alias("b")))


def _similar(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough; only their texts are moved."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for i in (2, 3):
                distinct = batch.column(i).dictionary_encode()
                sets = list(shingle_sets(distinct.dictionary, words))
                sides.append([sets[k] for k in distinct.indices.to_numpy(zero_copy_only=False)])
            good = []
            for x, y in zip(*sides):
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = stored(texts.join(members, "id", "left_semi").dropDuplicates(["id"]), "texts")
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
                 .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
                 .select("a", "b", "x", "y").mapInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: (``doc_id``, n_shingles, component_id).

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` per cent; groups are what links connect,
    named by their smallest id. Words are runs of non-blanks, A to Z lower-cased.
    A text of fewer words is one shingle; a null, empty or blank text has none and
    links with nothing. Other columns are ignored. Rows that repeat an id count
    as one document and come out as often as they went in.
    """
    prefixes = _prefixes(docs, doc_id, text, words, percent)
    classes = stored(prefixes.where("size > 0").groupBy("key").agg(F.min("id").alias("id")), "classes")

    # Lists of at least two different sets that have a shingle so early that it can be the first they share.
    distinct = prefixes.join(classes, ["key", "id"], "left_semi")
    entries = (distinct.select("id", "size", "common", F.posexplode("first").alias("at", "token"))
                       .where(f"size - at >= ceil({percent} * (size + ceil({percent} * size / 100)) / {100 + percent})"))
    lists = entries.groupBy("token").agg(F.max(F.struct("common", "id", "size", "at")).alias("typical"),
                                         F.min("id").alias("low"), F.max("id").alias("high"))
    met = stored(entries.join(lists.where("low < high").select("token", "typical"), "token"), "lists")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    # From the first shared shingle on, both sets must have room for the overlap that a link needs.
    needed = f"ceil({percent} * (a.size + b.size) / {100 + percent})"
    room = f"a.size - a.at >= {needed} and b.size - b.at >= {needed}"
    first = (met.select(F.struct("id", "size", "at").alias("a"), F.col("typical").alias("b"))
                .where("a.id != b.id").where(room)
                .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())
    first = stored(_possible(stored(first, "met-pairs"), distinct, needed), "typical-pairs")
    links = stored(_similar(first, texts, words, percent), "typical-links")
    groups = stored(component_labels(links), "groups")

    # What is still apart meets in full; the longer document says how many shingles to share.
    now = met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (now.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low < high").select("token"))
    # Flips laid over each other tell less, but are short enough to go with every list entry.
    brief = F.transform(F.sequence(F.lit(1), F.lit(BRIEF)), lambda i: F.aggregate(
        F.sequence(i, F.lit(FLIPS // 64), F.lit(BRIEF)), F.lit(0).cast("bigint"), lambda x, k: x.bitwiseXOR(F.element_at("flips", k))))
    briefs = distinct.select("id", brief.alias("brief")).dropDuplicates(["id"])
    now = stored(now.join(mixed, "token", "left_semi").drop("typical").join(briefs, "id"), "apart")
    longer = "(a.size > b.size or a.size = b.size and a.id > b.id)"
    pairs = stored(now.alias("a").join(now.alias("b"), F.expr(
        f"a.token = b.token and a.component != b.component and {longer} and {room}"
        f" and {_most_shared(BRIEF)} >= {needed}"))
        .select(F.col("a.id").alias("x"), F.col("b.id").alias("y")).distinct(), "early-pairs")
    heads = stored(distinct.join(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct(), "id", "left_semi")
                           .select("id", "size", "asked", "first", "flips").dropDuplicates(["id"]), "heads")
    shared = (f"size(array_intersect(slice(a.first, 1, int(a.size - {needed} + a.asked)),"
              f" slice(b.first, 1, int(b.size - {needed} + a.asked))))")
    rest = (pairs.join(heads.alias("a"), F.expr("x = a.id")).join(heads.alias("b"), F.expr("y = b.id"))
                 .where(f"{MOST_SHARED} >= {needed} and {shared} >= a.asked")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .join(first, ["a", "b"], "left_anti"))
    more = stored(_similar(stored(rest, "other-pairs"), texts, words, percent), "other-links")
    if not more.isEmpty():
        groups = component_labels(links.unionByName(more))

    named = (classes.join(groups, "id", "left")
                    .select("key", F.coalesce("component", "id").alias("component_id")))
    return (prefixes.join(named, "key", "left")
                    .select(F.col("id").alias(doc_id), F.col("size").cast("bigint").alias("n_shingles"),
                            F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but the smallest id of each near-duplicate group.

    Every column is kept; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, words, percent)
    dropped = groups.where(F.col("component_id") != F.col(doc_id)).select(doc_id).distinct()
    return docs.join(dropped, doc_id, "left_anti").select(*docs.columns)
