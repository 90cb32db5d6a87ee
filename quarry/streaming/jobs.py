"""Streaming jobs over landing folders of Parquet files.

Each job watches ``source_dir`` (files taken oldest first, one per micro-batch),
keeps its checkpoint and output under ``work_dir``, runs until the files
present are processed, and returns its final result table. Running it again
with the same ``work_dir`` resumes from the checkpoint and neither repeats
nor loses rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.features import RATING_UNREADABLE, clean_labeled_text
from ..sources import SCHEMAS
from ..sources.files import CSV_TEXT_OPTIONS
from . import runners
from . import transforms as tr


def daily_type_counts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Running count per (publication date, post type), complete mode, no watermark."""
    posts = runners.stream_files(spark, source_dir, SCHEMAS["posts"])
    runners.run_per_batch(tr.stream_daily_counts(posts), "complete", f"{work_dir}/out",
                          f"{work_dir}/checkpoint")
    return runners.latest_complete(spark, f"{work_dir}/out")


FINAL_COUNTS_SCHEMA = T.StructType([
    T.StructField("time_of_day", T.StringType()), T.StructField("status_type", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("n", T.LongType())])


def final_counts_csv(spark: SparkSession, source_dir: str, work_dir: str,
                     trigger: str = "5 seconds") -> DataFrame:
    """Counts per (time of day, raw type, load time), emitted once final, to a CSV sink.

    loaded_at is the event time with a 10-second watermark; append mode emits
    a key only when the watermark passes it, so each key is written once. The
    CSV folder and the checkpoint are separate; the file sink's commit log
    makes a restart neither duplicate nor lose keys.
    """
    posts = runners.stream_files(spark, source_dir, SCHEMAS["posts"])
    keyed = posts.select(tr.time_of_day("status_published").alias("time_of_day"),
                         "status_type", "loaded_at")
    counts = tr.stream_final_counts(keyed, ["time_of_day", "status_type"], "loaded_at",
                                    "10 seconds")
    runners.stream_to_files(counts, f"{work_dir}/csv", f"{work_dir}/checkpoint", fmt="csv",
                            trigger=trigger, header=True, **CSV_TEXT_OPTIONS)
    return (spark.read.schema(FINAL_COUNTS_SCHEMA).options(**CSV_TEXT_OPTIONS)
            .option("header", True).csv(f"{work_dir}/csv"))


def word_counts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Running count of each space-separated word over chat lines, complete mode."""
    lines = runners.stream_files(spark, source_dir, SCHEMAS["chat_lines"])
    runners.run_per_batch(tr.stream_word_count(lines), "complete", f"{work_dir}/out",
                          f"{work_dir}/checkpoint")
    return runners.latest_complete(spark, f"{work_dir}/out")


def window_word_counts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Word counts in 10-second windows sliding every 5 seconds by sent time, update mode.

    A 10-second watermark bounds the window state: windows close once the
    watermark passes their end, and lines arriving behind the watermark in
    force for their micro-batch are dropped.
    """
    lines = runners.stream_files(spark, source_dir, SCHEMAS["chat_lines"])
    exploded = lines.select("sent_at", F.explode(F.split("value", " ", -1)).alias("word"))
    counts = tr.stream_window_counts(exploded, "sent_at", ["word"], "10 seconds", "5 seconds",
                                     delay="10 seconds")
    runners.run_per_batch(counts, "update", f"{work_dir}/out", f"{work_dir}/checkpoint")
    return runners.latest_updates(spark, f"{work_dir}/out", ["window_start", "word"]) \
                  .select("window_start", "window_end", "word", "n")


def arrival_stamp(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Chat lines stamped with the processing time of their micro-batch, to a Parquet sink."""
    lines = runners.stream_files(spark, source_dir, SCHEMAS["chat_lines"])
    runners.stream_to_files(tr.stream_ingest_time(lines.select("line_id", "sent_at", "value")),
                            f"{work_dir}/out", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/out")


def hourly_station_starts(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Trip starts per station in hourly tumbling windows, one-hour watermark, update mode.

    The final table holds every window, including those still open when the
    input ends.
    """
    trips = runners.stream_files(spark, source_dir, SCHEMAS["trips"])
    counts = tr.stream_window_counts(trips, "start_time", ["from_station_id"], "1 hour",
                                     delay="1 hour")
    runners.run_per_batch(counts.drop("window_end"), "update", f"{work_dir}/out",
                          f"{work_dir}/checkpoint")
    return runners.latest_updates(spark, f"{work_dir}/out", ["window_start", "from_station_id"]) \
                  .select("window_start", "from_station_id", "n")


def unrated_reviews(spark: SparkSession, source_dir: str, model_path: str, work_dir: str) -> DataFrame:
    """Reviews with a text but no readable rating, each with the rating that a saved model predicts."""
    model = PipelineModel.load(model_path)
    reviews = clean_labeled_text(runners.stream_files(spark, source_dir, SCHEMAS["reviews"]), "review_text", "rating")
    unrated = reviews.where(F.col("reason") == RATING_UNREADABLE).select("review_id", "review_text")
    scored = model.transform(unrated).select("review_id", "review_text", F.col("prediction").cast("int").alias("prediction"))
    runners.stream_to_files(scored, f"{work_dir}/out", f"{work_dir}/checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{work_dir}/out")


def socket_word_count(spark: SparkSession, host: str, port: int = 9999) -> DataFrame:
    """Running word count over lines read from a socket (start it with a complete-mode sink)."""
    return tr.stream_word_count(runners.stream_socket(spark, host, port))
