"""Sources, sinks and runners for restartable streams.

Every query has its own checkpoint folder, so a restart resumes from the
last committed offsets. Sinks are idempotent per micro-batch: complete and
update output land in one folder per batch id (a replayed batch rewrites
its own folder), and append output uses Spark's file sink, whose commit log
lists exactly the files of committed batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 files_per_trigger: int = 1, **options) -> DataFrame:
    """Watch a folder; files are taken oldest first, ``files_per_trigger`` per micro-batch."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def stream_socket(spark: SparkSession, host: str, port: int = 9999) -> DataFrame:
    """Text lines from a socket, one row per line (column ``value``)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


STATE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(spark: SparkSession, writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a stream with at most two partitions of state per core.

    Every micro-batch opens and saves each partition of the state, however few rows it brings, so
    spare partitions cost time in every batch. A restarted stream keeps the number in its checkpoint.
    """
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    before = spark.conf.get(STATE_PARTITIONS)
    spark.conf.set(STATE_PARTITIONS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_PARTITIONS, before)


def _finish(query: StreamingQuery, trigger: str | None, timeout: float | None) -> None:
    """Wait for an available-now run to end, or drain a timed run and stop it."""
    try:
        if trigger is None:
            query.awaitTermination(timeout)
        else:
            query.processAllAvailable()
            # One more pass lets a watermark that moved in the last batch close its groups.
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_per_batch(df: DataFrame, mode: str, out_dir: str, checkpoint: str,
                  trigger: str | None = None, timeout: float | None = None,
                  name: str | None = None) -> None:
    """Run a complete- or update-mode stream writing each batch's rows to ``batch=<id>``."""
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (df.writeStream.outputMode(mode).foreachBatch(save)
                .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    _finish(_start(df.sparkSession, writer, trigger), trigger, timeout)


def run_batches(df: DataFrame, save: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: str | None = None, timeout: float | None = None) -> None:
    """Hand every micro-batch of new rows to ``save`` with its number.

    After a failure the last batch comes again with the same rows and number, so
    ``save`` must leave the same result when it is called twice.
    """
    writer = df.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    _finish(_start(df.sparkSession, writer, trigger), trigger, timeout)


def stream_to_files(df: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet",
                 trigger: str | None = None, timeout: float | None = None,
                 name: str | None = None, **options) -> None:
    """Run an append-mode stream into Spark's exactly-once file sink."""
    writer = (df.writeStream.outputMode("append").format(fmt).option("path", out_dir)
                .option("checkpointLocation", checkpoint))
    for k, v in options.items():
        writer = writer.option(k, v)
    if name:
        writer = writer.queryName(name)
    _finish(_start(df.sparkSession, writer, trigger), trigger, timeout)


def latest_complete(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result table of the last batch written by a complete-mode run."""
    batches = spark.read.parquet(out_dir)
    last = batches.agg(F.max("batch").alias("b")).first()["b"]
    return batches.where(F.col("batch") == last).drop("batch")


def latest_updates(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """Final table of an update-mode run: per key, the row from the latest batch."""
    rows = spark.read.parquet(out_dir)
    cols = [c for c in rows.columns if c != "batch"]
    best = F.max_by(F.struct(*cols), F.col("batch")).alias("__row")
    return rows.groupBy(*keys).agg(best).select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def stream_run(df: DataFrame, mode: str, name: str, checkpoint: str, sink: str = "memory",
               timeout: float | None = None) -> StreamingQuery:
    """Start a stream to the console or an in-memory table (for inspection, not production).

    With ``timeout`` the query is stopped after that many seconds; otherwise the
    caller owns the returned query.
    """
    query = (df.writeStream.outputMode(mode).format(sink).queryName(name)
               .option("checkpointLocation", checkpoint).start())
    if timeout is not None:
        query.awaitTermination(timeout)
        query.stop()
    return query
