"""Explicit-feedback matrix factorisation (ALS) and the reports built on it.

ALS is Spark's block-partitioned implementation: user and item factors are
shuffled between blocks each iteration, never gathered on one machine, and
its lineage is cut every ``checkpoint_interval`` iterations when the session
names a checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .relational import parts_by_key, rank_rows


def als_fit(ratings: DataFrame, user: str = "user_id", item: str = "book_id",
            rating: str = "rating", rank: int = 10, reg: float = 0.1, max_iter: int = 10,
            seed: int = 42, checkpoint_interval: int = 5) -> ALSModel:
    """Fit explicit-feedback ALS; unknown ids are dropped when scoring."""
    als = ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, regParam=reg,
              maxIter=max_iter, seed=seed, coldStartStrategy="drop", nonnegative=False,
              implicitPrefs=False, checkpointInterval=checkpoint_interval)
    return als.fit(ratings)


def als_predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user, item) pairs; pairs with an id unseen in training are dropped."""
    return model.transform(pairs)


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def _flatten(recs: DataFrame, key: str, other: str) -> DataFrame:
    return (recs.select(key, F.posexplode("recommendations").alias("pos", "rec"))
                .select(key, (F.col("pos") + 1).cast("int").alias("rank"),
                        F.col(f"rec.{other}").alias(other), F.col("rec.rating").alias("score")))


def recommend_items(model: ALSModel, n: int = 5) -> DataFrame:
    """Top ``n`` items per training user (already rated items are not excluded)."""
    return _flatten(model.recommendForAllUsers(n), model.getUserCol(), model.getItemCol())


def recommend_users(model: ALSModel, n: int = 5) -> DataFrame:
    """Top ``n`` users per training item."""
    return _flatten(model.recommendForAllItems(n), model.getItemCol(), model.getUserCol())


def als_user_scores(model: ALSModel, user_rows: DataFrame) -> DataFrame:
    """One user's rows scored, best prediction first (ties by item id), ranked.

    Ranking is a distributed sort, so even a user holding a large share of all
    rows is not numbered in a single task.
    """
    item = model.getItemCol()
    scored = model.transform(user_rows)
    return (rank_rows(scored, [F.col("prediction").desc(), F.col(item).asc()])
            .withColumn("rank", F.col("rank").cast("int")))


# Items of one part, and the rows that one task compares.
PART, COMPARED = 1_500, 1_200_000


def _pairs(rows: DataFrame, user: str, item: str) -> DataFrame:
    """(left, right, x, y): every two items of a user with their deviations, the smaller item left.

    Items are dealt out to parts of bounded size. A task compares two parts for many users, so it meets
    the same few pairs again and again, and sums by pair stay small in it. Where two parts have many
    rows, several tasks compare them, each for a share of the users.
    """
    parts = -(-rows.select(item).distinct().count() // PART) or 1
    meetings = parts * (parts + 1) // 2
    n = F.col("n")
    copies, pairs = rows.groupBy(user).agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(n * (F.least(n, F.lit(parts)) + 1)), F.sum(n * n / 2)).first()
    tasks = math.ceil(max((copies or 1) / COMPARED, min((pairs or 1) / COMPARED, meetings)))

    # A row goes only to parts in which its user has items.
    dealt = (rows.withColumn("part", F.pmod(F.xxhash64(item), F.lit(parts)).cast("int"))
                 .withColumn("parts", F.collect_set("part").over(Window.partitionBy(user))))
    low = dealt.select(user, F.col(item).alias("a"), F.col("deviation").alias("da"), F.col("part").alias("low"),
                       F.explode(F.filter("parts", lambda p: p >= F.col("part"))).alias("high"))
    high = dealt.select(user, F.col(item).alias("b"), F.col("deviation").alias("db"), F.col("part").alias("high"),
                        F.explode(F.filter("parts", lambda p: p <= F.col("part"))).alias("low"))
    # Tasks are dealt out along a line of meetings. Neighbours on it are of different parts, so that those of a popular
    # item's part go to different tasks. A part that meets itself brings its rows twice and has two places.
    apart = (F.col("high") - F.col("low")).cast("bigint")
    share = F.pmod(F.xxhash64(user), F.lit(1_000_000)) / 1_000_000
    place = F.when(apart == 0, 2 * (F.col("low") + share)).otherwise(parts + apart * parts - apart * (apart - 1) / 2 + F.col("low") + share)
    task = F.floor(place * tasks / (meetings + parts)).cast("int")
    low, high = (side.withColumn("task", task).repartitionById(tasks, F.col("task")) for side in (low, high))
    met = low.join(high, ["task", user, "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    first = F.col("a") < F.col("b")
    return met.select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"),
                      F.when(first, F.col("da")).otherwise(F.col("db")).alias("x"),
                      F.when(first, F.col("db")).otherwise(F.col("da")).alias("y"))


def similar_items(ratings: DataFrame, user: str, item: str, rating: str, n: int = 10, least_common: int = 10) -> DataFrame:
    """For every item, up to ``n`` others that the same users rate alike.

    A user's value for an item is the mean of their different ratings of it, and its
    deviation is taken from the mean of all their values. Similarity is the cosine of both items'
    deviations over their common users, of whom there must be ``least_common``. Columns: ``item``,
    rank, similar_``item``, similarity (above 0, 6 decimals), common_users.
    """
    values = stored(ratings.select(user, item, rating).distinct().groupBy(user, item).agg(F.avg(rating).alias("value")), "values")
    means = values.groupBy(user).agg(F.avg("value").alias("mean"))
    # An item with too few users can be no part of a pair.
    known = values.groupBy(item).agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least_common).select(item)
    rows = values.join(known, item).join(means, user).select(user, item, (F.col("value") - F.col("mean")).alias("deviation"))
    sums = _pairs(stored(rows, "deviations"), user, item).groupBy("left", "right").agg(
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") ** 2).alias("xx"), F.sum(F.col("y") ** 2).alias("yy"),
        F.count(F.lit(1)).alias("common_users"))
    alike = (sums.where((F.col("common_users") >= least_common) & (F.col("xx") >= 1e-9) & (F.col("yy") >= 1e-9))
                 .withColumn("similarity", F.round(F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")), 6))
                 .where(F.col("similarity") > 0))
    sides = F.explode(F.array(F.struct(F.col("left").alias("item"), F.col("right").alias("other")),
                              F.struct(F.col("right").alias("item"), F.col("left").alias("other"))))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), F.desc("common_users"), "other")
    return (alike.select(sides.alias("pair"), "similarity", "common_users").select("pair.*", "similarity", "common_users")
                 .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
                 .select(F.col("item").alias(item), "rank", F.col("other").alias(f"similar_{item}"), "similarity", "common_users"))


def hold_back_liked(values: DataFrame, user: str = "user_id", item: str = "book_id", rating: str = "rating",
                    liked: float = 4.0) -> tuple[DataFrame, DataFrame]:
    """One liked item held back per user with two items or more: (the other values, (user, held_out)).

    It is the one whose MD5 of ``user:item`` is smallest, so reruns agree. ``values`` has one row per user and item.
    """
    digest = F.md5(F.concat_ws(":", F.col(user).cast("string"), F.col(item).cast("string")).cast("binary"))
    held = (values.groupBy(user).agg(F.count(F.lit(1)).alias("n"),
                                     F.min(F.when(F.col(rating) >= liked, F.struct(digest.alias("digest"), F.col(item).alias("item")))).alias("least"))
                  .where("n >= 2 and least is not null").select(user, F.col("least.item").alias("held_out")))
    return values.join(held.withColumnRenamed("held_out", item), [user, item], "left_anti"), held


# Users and items that are scored together in one group, and the users of one score matrix in it.
USERS, ITEMS, ROWS = 4_096, 50_000, 256


def _best_unseen(n: int, user: str) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For a group of users (id, features, own) and one of items (id, features): each user's ``n`` best items not in own."""
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({user: [], "item": [], "score": []})]
        items = items.sort_values("id")
        ids = pd.Index(items["id"])
        factors = np.stack(items["features"]).astype("float64").T if len(items) else None
        for at in range(0, len(users) if len(items) else 0, ROWS):
            some = users.iloc[at:at + ROWS]
            scores = (np.stack(some["features"]).astype("float64") @ factors).astype("float32")
            place = ids.get_indexer(np.concatenate(some["own"].to_list()))
            row = np.repeat(np.arange(len(some)), some["own"].map(len))
            scores[row[place >= 0], place[place >= 0]] = -np.inf
            least = np.partition(scores, -min(n, len(ids)), axis=1)[:, -min(n, len(ids))]
            row, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            top = pd.DataFrame({user: some["id"].to_numpy()[row], "item": ids.to_numpy()[place], "score": scores[row, place]})
            found.append(top.sort_values([user, "score", "item"], ascending=[True, False, True]).groupby(user).head(n))
        return pd.concat(found)
    return best


def suggest_unseen(model: ALSModel, train: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """(user, model_items): up to ``n`` best-scored items per user that are not among their own in ``train``.

    Groups of users meet groups of items, and only a user's ``n`` best of a group go on. Ties: the smaller item first.
    """
    user, item = model.getUserCol(), model.getItemCol()
    spark = train.sparkSession
    groups, shelves = -(-users.count() // USERS) or 1, -(-model.itemFactors.count() // ITEMS) or 1
    own = parts_by_key(train.select(user, item).join(users.select(user), user, "left_semi"), user, rows=train.count())
    own = own.groupBy(F.col(user).alias("id")).agg(F.collect_set(item).alias("own"))
    readers = (model.userFactors.join(own, "id").withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
                    .crossJoin(spark.range(shelves).toDF("shelf")))
    stock = (model.itemFactors.withColumn("shelf", F.pmod(F.xxhash64("id"), F.lit(shelves)))
                  .crossJoin(spark.range(groups).toDF("group")))
    best = (readers.groupBy("group", "shelf").cogroup(stock.groupBy("group", "shelf"))
                   .applyInPandas(_best_unseen(n, user), f"{user} int, item int, score float"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "item")))
    return (parts_by_key(best, user, rows=n * shelves * groups * USERS).groupBy(user).agg(ranked.alias("ranked"))
            .select(user, F.slice(F.col("ranked.item"), 1, n).alias("model_items")))


def suggestion_hits(model: ALSModel, train: DataFrame, held: DataFrame, n: int = 5) -> DataFrame:
    """Per user of ``held`` (user, held_out): popular_hit, model_hit and model_items, the model's suggestions.

    The popular suggestions are the ``n`` items with most users in ``train`` that the user does not have there. So the
    held item is one if fewer than ``n`` others that the user lacks are more popular (ties: the smaller item first).
    """
    user, item = model.getUserCol(), model.getItemCol()
    held = parts_by_key(held, user, most=USERS * 16)
    # One row per item; the places come from a distributed sort.
    places = rank_rows(train.groupBy(item).agg(F.count(F.lit(1)).alias("users")), [F.desc("users"), F.asc(item)], "place")
    places = places.select(item, "place")
    wanted = held.join(places.toDF("held_out", "held_place"), "held_out")
    before = (train.select(user, item).join(wanted, user).join(places, item).where("place < held_place")
                   .groupBy(user).agg(F.count(F.lit(1)).alias("own_before")))
    popular = (wanted.join(before, user, "left")
                     .select(user, (F.col("held_place") - 1 - F.coalesce("own_before", F.lit(0)) < n).alias("popular_hit")))
    none = F.array().cast("array<int>")
    return (held.join(popular, user, "left").join(suggest_unseen(model, train, held, n), user, "left")
                .withColumn("model_items", F.coalesce("model_items", none))
                .select(user, "held_out", F.coalesce("popular_hit", F.lit(False)).alias("popular_hit"),
                        F.array_contains("model_items", F.col("held_out")).alias("model_hit"), "model_items"))


def hit_shares(hits: DataFrame) -> DataFrame:
    """One row: the number of users, and the share of them that each kind of suggestion hits."""
    share = lambda name: F.avg(F.col(name).cast("int")).alias(name.replace("hit", "share"))
    return hits.agg(F.count(F.lit(1)).alias("users"), share("popular_hit"), share("model_hit"))
