"""A keyed upsert table kept as versioned Parquet folders.

Each merge writes a complete new version and then a one-row commit record
(version, high-water mark of the ordering column). Readers and restarts only
trust committed versions, so a job stopped half-way re-runs its last batch.
As the greatest row of a key wins whenever it comes, a batch that is applied
again changes nothing, and rows that come late are not lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                               T.StructField("mark", T.LongType())])


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (last write wins).

    A grouped aggregate, so repeats of a key collapse map-side before the
    shuffle; a hot key costs one partial row per partition.
    """
    cols = [c for c in rows.columns]
    best = F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("__row")
    return rows.groupBy(*key).agg(best).select(*[F.col(f"__row.{c}").alias(c) for c in cols])


class SnapshotTable:
    """Upserts keyed rows; the row with the greatest ``order`` tuple per key wins."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str],
                 order: Sequence[str], watermark: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.key, self.order, self.watermark = list(key), list(order), watermark

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.path}/_commits")
        except AnalysisException:
            return None

    def last_commit(self) -> tuple[int, int | None]:
        commits = self._commits()
        if commits is None:
            return 0, None
        row = commits.agg(F.max_by("mark", "version").alias("mark"),
                          F.max("version").alias("version")).first()
        return (row["version"] or 0), row["mark"]

    def _version(self, version: int) -> DataFrame | None:
        return None if version == 0 else self.spark.read.parquet(f"{self.path}/v={version:06d}")

    def current(self) -> DataFrame | None:
        """The last committed version of the table, or None before the first merge."""
        return self._version(self.last_commit()[0])

    def merge(self, batch: DataFrame) -> int:
        """Apply one batch; returns the new version."""
        version, mark = self.last_commit()
        micros = F.unix_micros(F.col(self.watermark))
        state = self._version(version)
        if state is None:
            merged = latest_per_key(batch, self.key, self.order)
        else:
            # Only keys present in the batch are re-decided: the batch's key set
            # splits the current table into untouched rows, copied as they are,
            # and touched rows, merged with the batch.
            keys = batch.select(*self.key).distinct()
            untouched = state.join(keys, self.key, "left_anti")
            touched = state.join(keys, self.key, "left_semi")
            merged = untouched.unionByName(
                latest_per_key(touched.unionByName(batch), self.key, self.order))
        new_version = version + 1
        out = f"{self.path}/v={new_version:06d}"
        merged.write.mode("overwrite").parquet(out)
        batch_mark = batch.agg(F.max(micros).alias("m")).first()["m"]
        new_mark = max(m for m in (mark, batch_mark) if m is not None) \
            if (mark is not None or batch_mark is not None) else None
        (self.spark.createDataFrame([(new_version, new_mark)], _COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").json(f"{self.path}/_commits"))
        return new_version

    def apply_in_batches(self, rows: DataFrame, batches: int = 4) -> DataFrame:
        """Split ``rows`` by quantiles of the watermark column and merge them in order."""
        micros = F.unix_micros(F.col(self.watermark))
        bounds = rows.select(micros.alias("m")).approxQuantile(
            "m", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
        lower = None
        for upper in [*sorted(set(int(b) for b in bounds)), None]:
            part = rows
            if lower is not None:
                part = part.where(micros > lower)
            if upper is not None:
                part = part.where(micros <= upper)
            self.merge(part)
            lower = upper
        return self.current()
