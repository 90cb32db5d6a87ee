"""Jobs over explicit book ratings: keyed aggregates, lookups and ALS reports."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import features as fe
from ..operators import recommend
from ..operators.relational import head, parts_by_key
from ..session import exists, job_path, stored
from ..sources import read_table

ALS_SEED = 42
SPLIT_SEED = 42


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def book_rating_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of non-NULL ratings per book (re-ratings and repeats count)."""
    return agg.sum_count_by(ratings_table(spark, data_dir), "book_id", "rating",
                            sum_name="rating_sum", count_name="n_ratings")


def _most_rated(df: DataFrame, key: str) -> DataFrame:
    """One-row table with the key holding most rows (ties to the smallest key)."""
    counts = agg.count_by(df, key)
    return counts.orderBy(F.col("n").desc(), F.col(key).asc()).limit(1).select(key)


def book_rating_lookup(spark: SparkSession, data_dir: str, book_id: int | None = None) -> DataFrame:
    """Every rating row of one book (default: the most rated), repeats and NULLs kept."""
    ratings = ratings_table(spark, data_dir)
    if book_id is not None:
        return agg.lookup(ratings, "book_id", book_id, ["user_id", "rating"])
    chosen = F.broadcast(_most_rated(ratings, "book_id"))
    return ratings.join(chosen, "book_id", "left_semi").select("user_id", "rating")


def extreme_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest and largest (user_id, book_id, rating) record."""
    ratings = ratings_table(spark, data_dir).where(F.col("rating").isNotNull())
    return agg.extreme_records(ratings, ["user_id", "book_id", "rating"])


def rating_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each whole rating record occurs (NULL rating is a value of its own)."""
    return agg.count_by_value(ratings_table(spark, data_dir).select("user_id", "book_id", "rating"))


def rating_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users, books and records, and rated rows, from one grouped pass."""
    ratings = ratings_table(spark, data_dir)
    by_row = agg.count_by_value(ratings, name="__n")
    return by_row.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("book_id").alias("books"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("rating").isNotNull(), F.col("__n"))), F.lit(0))
         .cast("bigint").alias("rated_rows"))


def latest_book_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, book): the last one in stored order (file, then row position).

    Stored order comes from the Parquet scan's file path and row index, so the
    answer does not depend on how the scan is split into tasks.
    """
    ratings = ratings_table(spark, data_dir).select(
        "user_id", "book_id", "rating",
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    return agg.latest_by_key(ratings, ["user_id", "book_id"], "rating", ["__file", "__row"])


def sorted_ratings_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rated rows by rating desc, user asc, book asc, ranked 1..n."""
    ratings = ratings_table(spark, data_dir).where(F.col("rating").isNotNull())
    order = [F.col("rating").desc(), F.col("user_id").asc(), F.col("book_id").asc()]
    return head(ratings, n, order).select("rank", "user_id", "book_id", "rating")


# ---------------------------------------------------------------- ALS

def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings from 1 to 5; NULL and out-of-range values dropped, repeats kept."""
    return ratings_table(spark, data_dir).where(F.col("rating").between(1.0, 5.0))


def als_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return fe.seeded_split(valid_ratings(spark, data_dir), 0.8, SPLIT_SEED)


def als_model(spark: SparkSession, data_dir: str, refit: bool = False) -> ALSModel:
    """The fitted factorisation for this input, fitted once and kept on storage."""
    path = job_path(spark, data_dir, "book_als_model")
    if refit or not exists(spark, path):
        train, _ = als_split(spark, data_dir)
        recommend.als_fit(train, seed=ALS_SEED).write().overwrite().save(path)
    return ALSModel.load(path)


def book_als_rmse(spark: SparkSession, data_dir: str, refit: bool = False) -> DataFrame:
    """Rank-10 ALS fitted on 80% of valid ratings; RMSE over scorable held-out rows."""
    train, test = als_split(spark, data_dir)
    model = als_model(spark, data_dir, refit)
    err = F.col("rating") - F.col("prediction")
    sides = (train.select(F.lit(True).alias("is_train"), F.lit(None).cast("double").alias("sq"))
                  .unionByName(model.transform(test)
                               .select(F.lit(False).alias("is_train"), (err * err).alias("sq"))))
    return sides.agg(
        F.count(F.when(F.col("is_train"), 1)).alias("n_train"),
        F.count(F.when(~F.col("is_train"), 1)).alias("n_test_scored"),
        F.sqrt(F.avg("sq")).alias("rmse"))


def top_books_per_user(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-scored training books for every training user."""
    return recommend.recommend_items(als_model(spark, data_dir), n).select(
        "user_id", "rank", "book_id", "score")


def top_users_per_book(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-scored training users for every training book."""
    return recommend.recommend_users(als_model(spark, data_dir), n).select(
        "book_id", "rank", "user_id", "score")


def user_rated_books_scored(spark: SparkSession, data_dir: str,
                            user_id: int | None = None) -> DataFrame:
    """One user's rating rows (default: the most active user) with predictions, ranked."""
    ratings = ratings_table(spark, data_dir)
    if user_id is None:
        rows = ratings.join(F.broadcast(_most_rated(ratings, "user_id")), "user_id", "left_semi")
    else:
        rows = ratings.where(F.col("user_id") == user_id)
    scored = recommend.als_user_scores(als_model(spark, data_dir), rows)
    return scored.select("rank", "book_id", "rating", "prediction")


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Readers also liked': up to ten books per book that the same readers rate alike."""
    valid = ratings_table(spark, data_dir).where(F.col("rating").between(1, 5))
    return recommend.similar_items(valid, "user_id", "book_id", "rating").withColumnRenamed("common_users", "common_readers")


def book_suggestion_check(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Whether the model's book suggestions hit a liked book held back per reader, and whether popular books do.

    Ratings from 1 to 5 count; a reader's value for a book is the mean of their different ratings of it.
    ``recommend.hit_shares`` of the result reports both kinds over all readers.
    """
    valid = parts_by_key(ratings_table(spark, data_dir).where(F.col("rating").between(1, 5)), "user_id", "book_id").distinct()
    values = stored(valid.groupBy("user_id", "book_id").agg(F.avg("rating").alias("rating")), "values")
    train, held = recommend.hold_back_liked(values)
    train, held = stored(train, "train"), stored(held, "held")
    model = recommend.als_fit(train, seed=ALS_SEED)
    return recommend.suggestion_hits(model, train, held, n).select(
        "user_id", "held_out", "popular_hit", "model_hit", F.col("model_items").alias("model_books"))
