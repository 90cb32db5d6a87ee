"""Post exports that keep arriving as CSV files, taken into one typed table without repeats.

The table has a folder per micro-batch. Exact repeats were loaded at the same moment,
so a batch is compared only with rows loaded between its first and its last; as files
arrive roughly in that order, the statistics of most older files rule them out. A batch that is
run again after a failure is compared with the batches before it and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.posts import CLEAN_COLUMNS, bad_row_reason, clean_posts
from ..session import exists
from ..sources import SCHEMAS
from ..sources.files import CSV_TEXT_OPTIONS
from . import runners

UNREADABLE = "line"
# Time of loading in microseconds, as Parquet keeps no statistics of Spark's timestamps.
LOADED = "loaded_us"


def _with_reason(raw: DataFrame) -> DataFrame:
    """Raw rows and why each is bad, if it is; a line that does not fit the schema is bad as a whole."""
    reason = F.when(F.col(UNREADABLE).isNotNull(), F.lit("line unreadable")).otherwise(bad_row_reason(raw))
    return raw.withColumn("reason", reason)


def save_new_posts(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Write one batch's good rows that no earlier batch had, and its bad rows with a reason."""
    spark = batch.sparkSession
    table = f"{work_dir}/posts"
    raw = batch.persist()
    try:
        (_with_reason(raw).where(F.col("reason").isNotNull())
            .write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={batch_id}"))
        readable = raw.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE)
        good = cleaned = (clean_posts(readable).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).distinct()
                          .withColumn(LOADED, F.coalesce(F.unix_micros("loaded_at"), F.lit(0))).persist())
        if exists(spark, table):
            first, last = good.agg(F.min(LOADED), F.max(LOADED)).first()
            earlier = (spark.read.schema(T.StructType([*good.schema, T.StructField("batch", T.LongType())])).parquet(table)
                       .where((F.col("batch") < batch_id) & F.col(LOADED).between(first, last)))
            good = good.join(earlier, [good[c].eqNullSafe(earlier[c]) for c in CLEAN_COLUMNS], "left_anti")
        good.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        cleaned.unpersist()
    finally:
        raw.unpersist()


def csv_post_ingest(spark: SparkSession, source_dir: str, work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """All distinct good posts of the CSV files in ``source_dir``, typed, after the files present are taken in.

    Every file has a header line. Run again with the same ``work_dir``, the stream goes on with the
    files that it has not seen. Bad rows lie in ``work_dir``/quarantine, each with a reason.
    """
    schema = T.StructType([*SCHEMAS["posts"], T.StructField(UNREADABLE, T.StringType())])
    raw = runners.stream_files(spark, source_dir, schema, "csv", files_per_trigger, header=True, multiLine=True,
                               columnNameOfCorruptRecord=UNREADABLE, **CSV_TEXT_OPTIONS)
    runners.run_batches(raw, lambda batch, batch_id: save_new_posts(batch, batch_id, work_dir), f"{work_dir}/checkpoint")
    typed = clean_posts(spark.createDataFrame([], SCHEMAS["posts"])).select(*CLEAN_COLUMNS).schema
    return spark.read.schema(typed).parquet(f"{work_dir}/posts").select(*CLEAN_COLUMNS)
