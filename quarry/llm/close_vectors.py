"""Near-duplicate embeddings by spherical-cap filters.

Many random directions are spread over the sphere, and every vector goes to all
directions that it lies close to. Two close vectors then share some with high
probability, and only vectors that share one are compared, by their exact cosine.
The directions are all sums of one short code word for each part of the
coordinates, so that a vector's directions are listed without trying each.

A crowded direction is split into blocks, and each pair of blocks is a unit of
work of its own, so no task holds more than two blocks. A pair counts only where
its first common direction is, so no list of pairs is ever exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, cos, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import stored

# Vectors that one direction has on average, and most vectors in a block.
CROWD = 200
BLOCK = 4_000
# Directions that two vectors just close enough share on average.
SHARED = 9.0
# Share of the pairs just close enough that the directions must bring together.
FOUND = 0.98
# Shorter vectors are filled up with zeros to this size, as few directions fit between close ones otherwise.
LEAST_SIZE = 16


@dataclass(frozen=True)
class Filters:
    """``tables`` product codes of ``words`` by ``words`` directions in ``size`` dimensions."""

    size: int
    words: int
    tables: int
    reach: float
    seed: int = 0

    def codes(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per table a random rotation and the code words of both halves."""
        random = np.random.default_rng(self.seed)
        out = []
        for _ in range(self.tables):
            turn = np.linalg.qr(random.standard_normal((self.size, self.size)))[0]
            halves = []
            for width in (self.size // 2, self.size - self.size // 2):
                words = random.standard_normal((self.words, width))
                halves.append(words * sqrt(width / self.size) / np.linalg.norm(words, axis=1, keepdims=True))
            out.append((turn, *halves))
        return out


def _caps(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles, and the part of the sphere in ``size`` dimensions within each of them around a point."""
    step = pi / 20_000
    angles = (np.arange(20_000) + 0.5) * step
    part = np.cumsum(np.sin(angles) ** (size - 2))
    return angles + step / 2, part / part[-1]


def close_pairs(count: int, size: int, cosine: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at exactly this cosine."""
    random = np.random.default_rng(seed)
    one, other = random.standard_normal((2, count, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return one, cosine * one + sqrt(1 - cosine * cosine) * other


def meetings(one: np.ndarray, other: np.ndarray, filters: Filters) -> np.ndarray:
    """Per table (rows) and pair (columns) whether both vectors reach a common direction."""
    met = np.zeros((filters.tables, len(one)), bool)
    for table, code in enumerate(filters.codes()):
        (row, found), (other_row, other_found) = (list_filters(v, filters, [code]) for v in (one, other))
        common = np.intersect1d(row * filters.words ** 2 + found, other_row * filters.words ** 2 + other_found)
        met[table, common // filters.words ** 2] = True
    return met


def plan_filters(count: int, size: int, cosine: float, tables: int = 6) -> Filters:
    """Directions for ``count`` vectors: narrower and more the more vectors there are.

    The words of a table follow from how much of the sphere is close to two vectors
    at once. The directions of one table depend on each other, so how often a table
    brings such vectors together is tried out on random pairs; as tables are
    independent, that tells how many are needed to find ``FOUND`` of the pairs.
    """
    cosine = min(cosine, 1 - 1e-9)
    angles, part = _caps(size)
    last = int(np.searchsorted(part, min(0.02, CROWD / max(count, 1))))
    reach = cos(angles[last])
    # Of the directions at each angle to one vector, those that the other reaches too.
    near = angles[:last + 1] - angles[0] / 2
    rest = (reach - cosine * np.cos(near)) / (sqrt(1 - cosine * cosine) * np.sin(near))
    both = float((np.diff(part[:last + 1], prepend=0) * np.interp(np.arccos(np.clip(rest, -1, 1)), *_caps(size - 1))).sum())
    filters = Filters(size, max(2, ceil(sqrt(SHARED / max(both, 1e-300) / tables))), tables, reach)
    missed = 1 - meetings(*close_pairs(300, size, cosine), filters).mean()
    return replace(filters, tables=max(tables, ceil(log(1 - FOUND) / log(min(max(missed, 1e-9), 1 - 1e-9)))))


def list_filters(vectors: np.ndarray, filters: Filters, codes: list) -> tuple[np.ndarray, np.ndarray]:
    """(row, direction) for all directions that each unit vector reaches."""
    rows, found = [], []
    for table, (turn, first, second) in enumerate(codes):
        turned = vectors @ turn
        a, b = turned[:, :first.shape[1]] @ first.T, turned[:, first.shape[1]:] @ second.T
        row, i = np.nonzero(a + b.max(axis=1, keepdims=True) >= filters.reach)
        step = max(1, 4_000_000 // filters.words)
        for at in range(0, len(row), step):
            r, k = row[at:at + step], i[at:at + step]
            hit, j = np.nonzero(a[r, k][:, None] + b[r] >= filters.reach)
            rows.append(r[hit])
            found.append((table * filters.words + k[hit]) * filters.words + j)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Rows of length one in double precision; shorter lists are filled up with zeros."""
    out = np.zeros((len(column), size))
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _compare(size: int, cosine: float):
    """Links inside one block, or between two: per vector its links and a vector of its group."""
    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        here, low, high = (k.as_py() for k in key)
        rows = rows.combine_chunks()
        n = rows.num_rows
        ids, copies, block = (rows.column(c).to_numpy() for c in ("id", "copies", "block"))
        vectors = unit_vectors(rows.column("vector").chunk(0), size)
        lists = rows.column("filters").chunk(0)
        lengths = np.diff(lists.offsets.to_numpy())
        others = np.full((n, lengths.max()), -1, np.int64)
        others[np.arange(others.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, group = np.zeros(n, np.int64), np.arange(n)
        pairs = []
        for at in range(0, len(left), 500):
            i, j = np.nonzero(vectors[left[at:at + 500]] @ vectors[right].T >= cosine)
            i, j = left[at + i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            for k in range(0, len(i), 20_000):
                x, y = i[k:k + 20_000], j[k:k + 20_000]
                same = others[x][:, :, None] == others[y][:, None, :]
                first = ~(same & ((others[x] >= 0) & (others[x] < here))[:, :, None]).any(axis=(1, 2))
                np.add.at(links, x[first], copies[y[first]])
                np.add.at(links, y[first], copies[x[first]])
            pairs.append((i, j))
        i, j = (np.concatenate(p) for p in zip(*pairs)) if pairs else (group[:0], group[:0])
        while True:
            least = np.minimum(group[i], group[j])
            before = group.copy()
            np.minimum.at(group, i, least)
            np.minimum.at(group, j, least)
            group = group[group]
            if (group == before).all():
                break
        met = np.zeros(n, bool)
        met[i] = met[j] = True
        return pa.table({"id": pa.array(ids[met]), "near": pa.array(ids[group[met]]), "links": pa.array(links[met])})
    return compare


def close_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding",
                  seed: int = 0) -> DataFrame:
    """Which vectors have a cosine of at least ``cosine``, found with high probability.

    Columns: ``vec_id`` (an integer), n_links (other vectors linked directly), component_id
    (the smallest id that links lead to), kept (whether that is its own). Vectors
    that are null, zero or hold null or non-finite components link with nothing.
    Equal vectors are compared once and always linked. Rows that repeat an id count
    as vectors of their own with one name; other columns are ignored.
    """
    whole = F.expr(f"{embedding} is not null and forall({embedding}, v -> v is not null and not isnan(v)"
                   " and abs(v) < double('infinity')) and exists(" + embedding + ", v -> v != 0)")
    usable = vectors.where(whole).select(F.col(vec_id).cast("bigint").alias("id"),
                                         F.transform(embedding, lambda v: v + F.lit(0).cast("float")).alias("vector"))
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    facts = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    count, size = facts[0], max(facts[1] or 0, LEAST_SIZE)
    filters = replace(plan_filters(count, size, cosine), seed=seed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = filters.codes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, found = list_filters(unit_vectors(part.column(1), size), filters, codes)
                order = np.lexsort((found, row))
                bounds = np.searchsorted(row[order], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(found[order]))],
                    ["vector_id", "vector", "copies", "filters"])

    kind = distinct.schema["vector"].dataType.simpleString()
    listed = stored(distinct.select("id", "vector", "copies").mapInArrow(
        assign, f"vector_id bigint, vector {kind}, copies bigint, filters array<bigint>"), "filters")
    entries = listed.select(F.col("vector_id").alias("id"), "vector", "copies", "filters", F.explode("filters").alias("filter"))
    crowds = stored(entries.groupBy("filter").count().where("count > 1").select(
        "filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "crowds")
    units = (entries.join(crowds, "filter")
                    .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    found = stored(units.groupBy("filter", "low", "high").applyInArrow(
        _compare(size, cosine), "id bigint, near bigint, links bigint"), "close")
    groups = component_labels(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    named = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                     .join(groups, "id", "left")
                     .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")))
    named = stored(named, "named")
    linked = usable.join(named, "vector").select(F.col("id").alias(vec_id), "n_links", "component_id")
    alone = vectors.where(~F.coalesce(whole, F.lit(False))).select(
        F.col(vec_id).cast("bigint").alias(vec_id), F.lit(0).cast("bigint").alias("n_links"), F.col(vec_id).cast("bigint").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
