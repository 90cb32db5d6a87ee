"""Jobs over social-page post exports (several feeds mixed in one table).

The raw exports hold counts as text, types in odd case and dates as
``M/d/yyyy H:mm``. :func:`clean_posts` is the one cleaning step every post
job shares; each job then states which rows it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import clean_label, count_unreadable, parse_count, parse_time
from ..operators import aggregates as agg
from ..operators import joins
from ..operators.relational import bin_records, distinct_periods, number_by, sorted_values_by
from ..session import job_path
from ..sources import COUNT_COLUMNS, SCHEMAS, parse_delimited, read_csv_back, read_fields, read_table, write_csv, write_lines
from ..sources.files import write_partitioned
from ..sources.records import mixed_rows

CLEAN_COLUMNS = ["status_id", "feed", "status_type", "published", *COUNT_COLUMNS, "loaded_at"]

# Post types the yearly "commonest type" report knows, with their display labels.
TYPE_LABELS = {"photo": "Photo", "video": "Video", "link": "Link", "status": "Status"}


def raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _typed(raw: DataFrame) -> dict[str, Column]:
    return {
        "status_type": clean_label(raw["status_type"]),
        "published": parse_time(raw["status_published"]),
        **{c: parse_count(raw[c]) for c in COUNT_COLUMNS},
    }


def bad_row_reason(raw: DataFrame) -> Column:
    """NULL for a good raw post row, else the first reason it is bad."""
    typed = _typed(raw)
    bad_counts = F.array_compact(F.array(*[F.when(count_unreadable(raw[c]), F.lit(c))
                                           for c in COUNT_COLUMNS]))
    return (F.when(typed["status_type"].isNull(), F.lit("status_type missing"))
             .when(typed["published"].isNull(), F.lit("status_published unreadable"))
             .when(F.size(bad_counts) > 0,
                   F.concat(F.lit("count unreadable: "), F.array_join(bad_counts, ","))))


def clean_posts(raw: DataFrame) -> DataFrame:
    """Typed posts plus ``reason``: NULL for a good row, else why it is bad.

    Type trimmed and lower-cased (empty is NULL); counts trimmed, thousands
    separators removed and read as whole numbers; the date parsed as
    ``M/d/yyyy H:mm``. A row is bad when its type or date is missing after
    cleaning, or a present, non-blank count cannot be read.
    """
    typed = _typed(raw)
    return raw.select("status_id", "feed", *[typed[c].alias(c) for c in CLEAN_COLUMNS[2:-1]],
                      "loaded_at", bad_row_reason(raw).alias("reason"))


def good_posts(raw: DataFrame) -> DataFrame:
    """Good rows, one per distinct cleaned row."""
    return clean_posts(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).distinct()


def posts_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_posts(raw_posts(spark, data_dir))


def posts_good(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_posts(raw_posts(spark, data_dir))


# ---------------------------------------------------------------- ingest

def clean_post_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post table plus a quarantine table of bad rows with their reason.

    Both tables are written (overwrite, so a re-run over the same input gives
    the same tables); the typed table is returned as read back.
    """
    cleaned = posts_cleaned(spark, data_dir)
    good_dir = job_path(spark, data_dir, "posts_clean")
    bad_dir = job_path(spark, data_dir, "posts_quarantine")
    cleaned.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).distinct() \
        .write.mode("overwrite").parquet(good_dir)
    raw = raw_posts(spark, data_dir)
    (raw.withColumn("reason", bad_row_reason(raw))
        .where(F.col("reason").isNotNull())
             .write.mode("overwrite").parquet(bad_dir))
    return spark.read.parquet(good_dir)


def posts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good posts exported as CSV with a header, returned as read back from the files."""
    good = posts_good(spark, data_dir)
    path = write_csv(good, job_path(spark, data_dir, "posts_csv"))
    return read_csv_back(spark, path, good.schema)


def post_snapshot_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Current row per status, applied as loaded_at-ordered upserts in several batches."""
    from ..operators.snapshots import SnapshotTable
    good = posts_good(spark, data_dir)
    table = SnapshotTable(spark, job_path(spark, data_dir, "posts_snapshot"), key=["status_id"],
                          order=["loaded_at", "feed"], watermark="loaded_at")
    return table.apply_in_batches(good, batches)


# ---------------------------------------------------------------- feeds

FEED_COLUMNS = ["status_id", "left_type", "left_published", "left_reactions",
                "right_type", "right_published", "right_reactions", "right_shares"]


def _feed_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = raw_posts(spark, data_dir)
    left = raw.where(F.col("feed") == "FB2").select(
        "status_id", F.col("status_type").alias("left_type"),
        F.col("status_published").alias("left_published"),
        F.col("num_reactions").alias("left_reactions"))
    right = raw.where(F.col("feed") == "FB3").select(
        "status_id", F.col("status_type").alias("right_type"),
        F.col("status_published").alias("right_published"),
        F.col("num_reactions").alias("right_reactions"),
        F.col("num_shares").alias("right_shares"))
    return left, right


def _feed_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    left, right = _feed_sides(spark, data_dir)
    return joins.JOINS[how](left, right, "status_id").select(*FEED_COLUMNS)


def feed_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """FB2 rows paired with FB3 rows of the same status id."""
    return _feed_join(spark, data_dir, "inner")


def feed_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """FB2 rows with their FB3 matches, unmatched FB2 rows kept."""
    return _feed_join(spark, data_dir, "left")


def feed_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """FB3 rows with their FB2 matches, unmatched FB3 rows kept."""
    return _feed_join(spark, data_dir, "right")


def feed_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the FB2 and FB3 exports on status id."""
    return _feed_join(spark, data_dir, "full")


def feed_union_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row reaction summary over the bag union of the FB2 and FB3 exports."""
    rows = posts_cleaned(spark, data_dir).where(F.col("feed").isin("FB2", "FB3"))
    r, p = F.col("num_reactions"), F.col("published")

    def when_dated(order: Column) -> Column:
        return F.when(p.isNotNull(), F.struct(order, F.col("status_id")))

    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(r).alias("distinct_reactions"),
        F.min(r).alias("min_reactions"), F.max(r).alias("max_reactions"),
        F.sum(r).alias("sum_reactions"), F.sum_distinct(r).alias("sum_distinct"),
        F.avg(r).alias("mean_reactions"),
        F.min_by("status_id", when_dated(F.unix_micros(p))).alias("first_status_id"),
        F.min_by("status_id", when_dated(-F.unix_micros(p))).alias("last_status_id"),
    )


def export_growth(records: DataFrame) -> DataFrame:
    """How reactions grew from the first export (FB2) to the second (FB3), both mixed in one text.

    ``records`` are CSV records, each led by its feed. Posts of the same id are compared where both have
    a number of reactions; year and type are those of the first export.
    """
    columns = [c for c in SCHEMAS["posts"].names if c != "feed"]
    good = good_posts(mixed_rows(records, columns).withColumn("loaded_at", F.col("loaded_at").try_cast("timestamp")))
    known = good.where(F.col("num_reactions").isNotNull())
    before = known.where(F.col("feed") == "FB2").select("status_id", _year(), "status_type", F.col("num_reactions").alias("before"))
    after = known.where(F.col("feed") == "FB3").select("status_id", F.col("num_reactions").alias("after"))
    return before.join(after, "status_id").groupBy("year", "status_type").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("before").alias("reactions_before"), F.sum("after").alias("reactions_after"),
        F.count_if(F.col("after") > F.col("before")).alias("grown"))


def page_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and month: posts, engagement, change of reactions on the month before, and the best post."""
    counts = ["num_reactions", "num_comments", "num_shares"]
    good = posts_good(spark, data_dir)
    # Repeated rows cannot change a maximum, so Spark skips the search for them over whole rows.
    latest = F.max(F.struct("loaded_at", "feed", "published", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))
    current = good.groupBy("status_id").agg(latest.alias("post")).select(
        "status_id", F.substring_index("status_id", "_", 1).alias("page_id"), F.trunc("post.published", "month").alias("month"), "post.*")
    months = current.groupBy("page_id", "month").agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(c).alias(c[4:]) for c in counts],
        F.min(F.struct((-F.col("num_reactions")).alias("less"), "status_id"))["status_id"].alias("top_post"))
    in_order = Window.partitionBy("page_id").orderBy("month")
    previous = F.when(F.lag("month").over(in_order) == F.add_months("month", -1), F.lag("reactions").over(in_order))
    change = F.col("reactions") / F.nullif(F.col("previous_reactions"), F.lit(0)) - 1
    return months.withColumn("previous_reactions", previous).select(
        "page_id", "month", "posts", "reactions", "comments", "shares", "previous_reactions", change.alias("change"), "top_post")


# ---------------------------------------------------------------- whole-table counts

def distinct_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with exact repeated rows removed (NULLs compare equal)."""
    return raw_posts(spark, data_dir).distinct()


def post_counts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct status ids and rows with a reactions value.

    One shuffle: rows are first grouped by the whole record (repeats collapse
    map-side), and every figure is derived from that much smaller table.
    """
    raw = raw_posts(spark, data_dir)
    by_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    return by_row.agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("status_id").alias("distinct_status_ids"),
        F.coalesce(F.sum(F.when(F.col("num_reactions").isNotNull(), F.col("__n"))),
                   F.lit(0)).cast("bigint").alias("typed_rows"),
    ).select(F.col("rows").cast("bigint"), "distinct_rows", "distinct_status_ids", "typed_rows")


# ---------------------------------------------------------------- type reports

def _year() -> Column:
    return F.year("published").alias("year")


def top_post_types_per_year(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` commonest post types in each publication year."""
    posts = posts_cleaned(spark, data_dir).select(_year(), "status_type")
    return agg.top_n_by(posts, "year", "status_type", n)


def top_types_in_lines(lines: DataFrame, n: int = 2, sep: str = "\t") -> DataFrame:
    """The ``n`` commonest post types per year, from exports kept as text lines.

    A line holds status id, feed, type and publication date. Exports may have been
    joined end to end: header lines are skipped wherever they stand.
    """
    rows = parse_delimited(lines, ["status_id", "feed", "status_type", "status_published"], sep,
                           header_token="status_published")
    posts = rows.select(F.year(parse_time("status_published")).alias("year"),
                        clean_label("status_type").alias("status_type"))
    return agg.top_n_by(posts, "year", "status_type", n)


def commonest_post_type_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single commonest known post type per year, with capitalised labels."""
    from ..functions import recode
    posts = posts_cleaned(spark, data_dir).select(
        _year(), recode("status_type", TYPE_LABELS).alias("status_type"))
    return agg.most_frequent_by(posts, "year", "status_type").select("year", "status_type", "n")


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned post type (NULL type included), saved as tab-separated lines."""
    counts = agg.count_by(posts_cleaned(spark, data_dir).select("status_type"), "status_type")
    path = write_lines(counts, job_path(spark, data_dir, "post_type_counts"), sep="\t")
    return read_fields(spark, path, counts.columns).withColumn("n", F.col("n").cast("bigint"))


def mean_reactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reactions per post type, rounded half-even to two digits."""
    posts = posts_cleaned(spark, data_dir)
    return agg.mean_by(posts, "status_type", "num_reactions", 2, name="mean_reactions")


def bin_posts_2018(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Raw rows of one year routed to one folder per cleaned post type."""
    raw = raw_posts(spark, data_dir)
    binned = bin_records(raw, clean_label("status_type"),
                         where=F.year(parse_time("status_published")) == year)
    path = write_partitioned(binned, job_path(spark, data_dir, f"posts_bins_{year}"), "bin")
    return spark.read.schema(T.StructType([*raw.schema, T.StructField("bin", T.StringType())])).parquet(path)


def active_months_2018(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Month numbers of ``year`` with at least one published post."""
    posts = raw_posts(spark, data_dir).select(parse_time("status_published").alias("published"))
    return distinct_periods(posts, "published", year, "month").select(
        F.col("month").cast("int"))


def _yearly_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_cleaned(spark, data_dir).where(F.col("published").isNotNull()) \
        .select(_year(), "num_reactions")


def reactions_above_threshold_by_year(spark: SparkSession, data_dir: str,
                                      threshold: int = 3000) -> DataFrame:
    """Per year, the ascending list of reaction counts above ``threshold``."""
    return sorted_values_by(_yearly_reactions(spark, data_dir), ["year"], "num_reactions",
                            above=threshold, name="reactions")


def ranked_reactions_by_year(spark: SparkSession, data_dir: str, threshold: int = 3000) -> DataFrame:
    """Per year, the reaction counts above ``threshold`` in ascending order, one row each.

    The long form of :func:`reactions_above_threshold_by_year`, for years of any size.
    """
    rows = _yearly_reactions(spark, data_dir).where(F.col("num_reactions") > threshold)
    return number_by(rows, ["year"], [F.col("num_reactions").asc()]) \
        .select("year", "position", "num_reactions")


def _reaction_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    posting = F.trim("num_reactions")
    return raw_posts(spark, data_dir).select(clean_label("status_type").alias("status_type"),
                                             F.when(posting != "", posting).alias("posting")) \
        .where(F.col("status_type").isNotNull())


def reactions_index_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted list: post type -> sorted raw reaction texts of its rows."""
    return agg.inverted_index(_reaction_postings(spark, data_dir), "status_type", "posting")


def reaction_postings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted list with one row per posting, for types of any size."""
    rows = _reaction_postings(spark, data_dir).where(F.col("posting").isNotNull())
    return number_by(rows, ["status_type"], [F.col("posting").asc()]) \
        .select("status_type", "position", "posting")


def popular_posts(spark: SparkSession, data_dir: str, threshold: int = 3000) -> DataFrame:
    """Rows whose cleaned reactions exceed ``threshold``, repeats kept."""
    raw = raw_posts(spark, data_dir)
    reactions = parse_count("num_reactions")
    return raw.where(reactions > threshold).select(
        "status_id", "feed", "status_type", "status_published", reactions.alias("num_reactions"))
