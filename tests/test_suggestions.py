"""Book suggestions against a held-back liked book, compared with a plain computation."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import baskets, recommend, relational
from quarry.plans import ratings


def test_suggestions_against_held_back_books(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "ratings.parquet")).where("rating between 1 and 5").distinct().collect()
    given = defaultdict(lambda: defaultdict(list))
    for r in rows:
        given[r["user_id"]][r["book_id"]].append(r["rating"])
    held, own = {}, {}
    for user, books in given.items():
        liked = [b for b, values in books.items() if sum(values) / len(values) >= 4]
        if len(books) > 1 and liked:
            held[user] = min(liked, key=lambda b: hashlib.md5(f"{user}:{b}".encode()).hexdigest())
        own[user] = set(books) - {held.get(user)}
    readers = Counter(b for books in own.values() for b in books)
    popular = sorted(readers, key=lambda b: (-readers[b], b))

    result = ratings.book_suggestion_check(spark, sf001)
    got = {r["user_id"]: r for r in result.collect()}
    assert {u: r["held_out"] for u, r in got.items()} == held
    for user, r in got.items():
        best = [b for b in popular if b not in own[user]][:5]
        assert r["popular_hit"] == (held[user] in best)
        assert r["model_hit"] == (held[user] in r["model_books"])
        assert len(set(r["model_books"])) == len(r["model_books"]) == min(5, len(popular) - len(own[user]))
        assert not own[user] & set(r["model_books"])
    shares = recommend.hit_shares(result).first()
    assert shares["users"] == len(got)
    assert abs(shares["popular_share"] - sum(r["popular_hit"] for r in got.values()) / len(got)) < 1e-9


def test_no_ratings_give_no_held_back_books(spark):
    values = spark.createDataFrame([], "user_id int, book_id int, rating double")
    train, held = recommend.hold_back_liked(values)
    assert train.count() == held.count() == 0


def test_best_unseen_books_over_many_groups_with_ties(spark, monkeypatch):
    for name, size in (("USERS", 7), ("ITEMS", 4), ("ROWS", 2)):
        monkeypatch.setattr(recommend, name, size)
    rows = [(u, b, float(1 + (u * b) % 5)) for u in range(1, 31) for b in range(1, 13) if (u + b) % 3]
    rows += [(1, b, 5.0) for b in range(20, 28)]  # one reader alone rates these alike, so their scores tie
    train = spark.createDataFrame(rows, "user_id int, book_id int, rating double")
    model = recommend.als_fit(train, max_iter=3)
    users = train.select("user_id").distinct()
    got = {r["user_id"]: r["model_items"] for r in recommend.suggest_unseen(model, train, users, 5).collect()}
    books = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for r in model.userFactors.collect():
        own = {b for u, b, _ in rows if u == r["id"]}
        score = {b: np.float32(np.array(r["features"]) @ f) for b, f in books.items() if b not in own}
        assert len(got[r["id"]]) == len(set(got[r["id"]])) == min(5, len(score)) and not own & set(got[r["id"]])
        best = sorted(score.values(), reverse=True)[:5]
        assert np.allclose([score[b] for b in got[r["id"]]], best, atol=1e-5)
    assert len(got) == 30


def test_lists_are_gathered_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(relational, "TASK_ROWS", 100)
    monkeypatch.setattr(baskets, "BASKETS", 20)
    lines = spark.range(1_000).select((F.col("id") % 200).alias("member"), F.concat(F.lit("item "), F.col("id") % 7).alias("item"))
    held = baskets.build_baskets(lines, "member", "item")
    rules = spark.createDataFrame([(["item 1"], "new")], "antecedent array<string>, consequent string")
    for df, least in ((held, 8), (baskets.suggest_items(rules, held, "member"), 8)):
        assert df.count() == 200
        assert df.groupBy(F.spark_partition_id()).count().count() >= least
