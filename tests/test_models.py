"""Model, basket and text jobs: laws from their purpose, brute force and exact round trips."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from quarry.operators import baskets as bk
from quarry.operators import features as fe
from quarry.operators import metrics
from quarry.plans import groceries, groceries_sql, posts_ml, ratings, reviews
from tests.oracle import assert_same, duck_rows


# ---------------------------------------------------------------- ALS

def test_als_rmse_beats_training_mean(spark, sf001):
    row = ratings.book_als_rmse(spark, sf001).first()
    train, test = ratings.als_split(spark, sf001)
    mean = train.agg(F.avg("rating")).first()[0]
    base = math.sqrt(test.agg(F.avg((F.col("rating") - mean) ** 2)).first()[0])
    assert row["n_train"] == train.count()
    assert 0 < row["n_test_scored"] <= test.count()
    assert row["rmse"] < base


def test_top_books_laws(spark, sf001):
    recs = ratings.top_books_per_user(spark, sf001).collect()
    train, _ = ratings.als_split(spark, sf001)
    n_books = train.select("book_id").distinct().count()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert set(by_user) == {r["user_id"] for r in train.select("user_id").distinct().collect()}
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(5, n_books) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert len({r["book_id"] for r in rows}) == len(rows)


def test_top_users_laws(spark, sf001):
    train, _ = ratings.als_split(spark, sf001)
    n_users = train.select("user_id").distinct().count()
    by_book = {}
    for r in ratings.top_users_per_book(spark, sf001).collect():
        by_book.setdefault(r["book_id"], []).append(r)
    assert set(by_book) == {r["book_id"] for r in train.select("book_id").distinct().collect()}
    for rows in by_book.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(5, n_users) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert len({r["user_id"] for r in rows}) == len(rows)


def test_user_rated_books_scored_laws(spark, sf001):
    rows = sorted(ratings.user_rated_books_scored(spark, sf001).collect(), key=lambda r: r["rank"])
    assert rows, "the most active user has rated books"
    assert all(a["prediction"] >= b["prediction"] for a, b in zip(rows, rows[1:]))


# ---------------------------------------------------------------- baskets

def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] += 1
    return {c: f for c, f in counts.items() if f >= need}, n


def test_fpgrowth_matches_brute_force(spark):
    # Small baskets made up for the test, with a repeated item and a combined item.
    rows = [(1, "milk"), (1, "bread/butter"), (1, "milk"), (2, "milk"), (2, "bread"),
            (3, "butter"), (3, " Bread "), (3, "jam"), (4, "milk"), (4, "jam"), (5, None)]
    df = spark.createDataFrame(rows, "member bigint, item string")
    baskets = bk.build_baskets(df, "member", "item")
    got_baskets = {r["member"]: r["items"] for r in baskets.collect()}
    assert got_baskets[1] == ["bread", "butter", "milk"] and got_baskets[3] == ["bread", "butter", "jam"]
    model = bk.fit_fpgrowth(baskets, min_support=0.4, min_confidence=0.2)
    got = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(model).collect()}
    want, n = _brute_itemsets(list(got_baskets.values()), 0.4)
    assert got == want
    rules = bk.association_rules(model, above=0.0).collect()
    for r in rules:
        ante = tuple(sorted(r["antecedent"]))
        both = tuple(sorted(ante + (r["consequent"],)))
        assert r["confidence"] == pytest.approx(want[both] / want[ante])
        assert r["support"] == pytest.approx(want[both] / n)
        assert r["lift"] == pytest.approx(r["confidence"] / (want[(r["consequent"],)] / n))
    completions = {r["member"]: r["suggestions"] for r in bk.complete_baskets(model, baskets, "member").collect()}
    for member, items in got_baskets.items():
        expect = sorted({r["consequent"] for r in rules if set(r["antecedent"]) <= set(items)} - set(items))
        assert completions[member] == expect


def test_frequent_items_and_pairs_match_sql(spark, sf001):
    small = groceries.frequent_itemsets(spark, sf001).where(F.size("items") <= 2)
    assert_same(small, groceries_sql.FREQUENT_ITEMS_AND_PAIRS_SQL, sf001)


def test_association_rules_threshold(spark, sf001):
    rules = groceries.association_rules(spark, sf001).collect()
    assert rules and all(r["confidence"] > 0.4 for r in rules)
    assert all(r["antecedent"] == sorted(r["antecedent"]) for r in rules)


# ---------------------------------------------------------------- post models

def test_linear_regression_laws(spark, sf001):
    row = posts_ml.loves_linear_regression(spark, sf001).first()
    assert row["coefficient"] > 0
    assert row["n_train"] + row["n_test"] == posts_ml._loves_rows(spark, sf001).count()
    again = posts_ml.loves_linear_regression(spark, sf001).first()
    assert again == row


def test_tree_regression_beats_mean(spark, sf001):
    row = posts_ml.loves_tree_regression(spark, sf001).first()
    assert row["r2"] > 0


@pytest.mark.parametrize("job", ["post_type_logistic", "post_type_tree"])
def test_type_classifiers_beat_majority(spark, sf001, job):
    rows = getattr(posts_ml, job)(spark, sf001).collect()
    train, _ = posts_ml._split(posts_ml._type_rows(spark, sf001))
    top = train.groupBy("status_type").count().orderBy(F.desc("count")).first()["count"] / train.count()
    acc = sum(r["status_type"] == r["predicted_type"] for r in rows) / len(rows)
    assert acc > top
    if job == "post_type_tree":
        assert all(0 <= r["probability"] <= 1 for r in rows)


def test_clusters_laws(spark, sf001):
    choice = posts_ml.choose_cluster_count(spark, sf001).collect()
    assert sorted(r["k"] for r in choice) == [2, 3, 4]
    assert sum(r["chosen"] for r in choice) == 1
    assert all(-1 <= r["silhouette"] <= 1 for r in choice)
    k = next(r["k"] for r in choice if r["chosen"])
    clusters = posts_ml.reaction_clusters(spark, sf001)
    scaled = posts_ml.standardize_reactions(spark, sf001)
    rows = clusters.join(scaled, ["status_id", "feed"]).collect()
    assert {r["cluster"] for r in rows} == set(range(k))
    means = {}
    for c in range(k):
        pts = [(r["sads_scaled"], r["reactions_scaled"]) for r in rows if r["cluster"] == c]
        means[c] = (sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts))
    near = sum(min(means, key=lambda c: (r["sads_scaled"] - means[c][0]) ** 2
                   + (r["reactions_scaled"] - means[c][1]) ** 2) == r["cluster"] for r in rows)
    assert near >= 0.99 * len(rows)


def test_silhouette_matches_brute_force(spark):
    pts = [(0.0, 0.0, "a"), (0.0, 1.0, "a"), (5.0, 5.0, "b"), (6.0, 5.0, "b"), (5.0, 7.0, "b"),
           (9.0, 0.0, "c")]
    df = spark.createDataFrame(pts, "x double, y double, c string")
    got = metrics.silhouette(df, ["x", "y"], "c").first()

    def d(p, q):
        return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2
    scores = []
    for p in pts:
        own = [q for q in pts if q[2] == p[2] and q is not p]
        if not own:
            scores.append(0.0)
            continue
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q in pts if q[2] == c) / sum(q[2] == c for q in pts)
                for c in {q[2] for q in pts} - {p[2]})
        scores.append((b - a) / max(a, b))
    assert got["silhouette"] == pytest.approx(sum(scores) / len(scores))
    assert got["n"] == 6 and got["clusters"] == 3


def test_keyed_split_is_stable_and_near_80_percent(spark):
    ids = spark.range(20000).select(F.concat(F.lit("id_"), F.col("id").cast("string")).alias("k"))
    a = fe.keyed_split(ids, "k")
    b = fe.keyed_split(ids.repartition(7), "k")
    joined = a.join(b.withColumnRenamed("side", "side2"), "k")
    assert joined.where(F.col("side") != F.col("side2")).count() == 0
    share = a.where(F.col("side") == "train").count() / 20000
    assert abs(share - 0.8) < 0.01


def test_keyed_split_job_keeps_feeds_together(spark, sf001):
    rows = posts_ml.keyed_split(spark, sf001)
    assert rows.groupBy("status_id").agg(F.countDistinct("side").alias("s")).where("s > 1").count() == 0


# ---------------------------------------------------------------- text

def test_tokens_follow_whitespace_rules(spark):
    # Review text made up for the test: leading, doubled and trailing white space.
    df = spark.createDataFrame([(1, " The  Dress\tis LOVELY! ", 5)], "review_id bigint, review_text string, rating int")
    row = reviews._words(df).first()
    assert row["tokens"] == ["", "the", "", "dress", "is", "lovely!"]
    assert row["words"] == ["", "", "dress", "lovely!"]


def test_hashed_tf_long_form_counts_every_word(spark, sf001):
    long = reviews.review_hashed_tf(spark, sf001)
    per_review = {r["review_id"]: r["total"] for r in
                  long.groupBy("review_id").agg(F.sum("count").alias("total")).collect()}
    words = reviews._words(reviews.labeled_reviews(spark, sf001)).select("review_id", "words").collect()
    assert per_review == {r["review_id"]: float(len(r["words"])) for r in words if r["words"]}
    assert long.where((F.col("bucket") < 0) | (F.col("bucket") >= 2 ** 18)).count() == 0
    # Apart from rare collisions, bucket counts are the per-review word counts.
    vecs = fe.hashed_tf("words", "tf").transform(reviews._words(reviews.labeled_reviews(spark, sf001)))
    want = {r["review_id"]: sorted(r["tf"].values) for r in vecs.select("review_id", "tf").collect()}
    got = {}
    for r in long.collect():
        got.setdefault(r["review_id"], []).append(r["count"])
    same = sum(sorted(got.get(k, [])) == v for k, v in want.items() if v)
    assert same >= 0.99 * sum(1 for v in want.values() if v)


def test_tf_idf_matches_formula(spark, sf001):
    rows = reviews.review_tf_idf(spark, sf001).collect()
    n = reviews.labeled_reviews(spark, sf001).count()
    df = Counter(r["word"] for r in rows)
    for r in rows[:500]:
        assert r["tfidf"] == pytest.approx(r["tf"] * math.log((n + 1) / (df[r["word"]] + 1)))


def test_tf_idf_of_repeated_ids_and_odd_texts_splits_texts_once(spark, scratch):
    # Reviews made up for the test.
    texts = [(1, "Red dress  red", "5"), (1, "the dress", "4"), (2, " ", "5"), (3, None, "5"), (4, "Red", "good"), (5, "the and", "3"),
             (None, "blue dress", "2"), (6, "blue", "1")]
    rows = spark.createDataFrame(texts, "review_id bigint, review_text string, rating string")
    rows.write.parquet(f"{scratch}/reviews.parquet")
    found = reviews.review_tf_idf(spark, scratch)
    counts = {(1, "red"): 2, (1, "dress"): 2, (1, ""): 1, (None, "blue"): 1, (None, "dress"): 1, (6, "blue"): 1}
    df = Counter(word for _, word in counts)
    got = {(r["review_id"], r["word"]): (r["tf"], round(r["tfidf"], 9)) for r in found.collect()}
    assert got == {k: (n, round(n * math.log(6 / (df[k[1]] + 1)), 9)) for k, n in counts.items()}
    # The join reads finished counts: no text is split and no term count shuffled in it.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Exchange hashpartitioning" not in plan


def test_compact_hashing_gives_same_predictions_as_hashing_tf(spark, sf001):
    train, test = reviews._split(spark, sf001)
    base = [fe.tokenizer("review_text", "tokens"), fe.stop_words("tokens", "words")]
    wide = Pipeline(stages=[*base, fe.hashed_tf("words", "features"),
                            LogisticRegression(maxIter=15)]).fit(train)
    compact = Pipeline(stages=[*base, *fe.compact_hashed_tf("words", "features"),
                               LogisticRegression(maxIter=15)]).fit(train)
    a = {r["review_id"]: r["prediction"] for r in wide.transform(test).collect()}
    b = {r["review_id"]: r["prediction"] for r in compact.transform(test).collect()}
    assert a.keys() == b.keys()
    # The two hash functions collide on different word pairs, nothing else differs.
    assert sum(a[k] == b[k] for k in a) >= 0.97 * len(a)


@pytest.mark.parametrize("job", ["review_text_classifier", "review_tfidf_classifier"])
def test_text_classifier_laws(spark, sf01, job):
    # About 460 training reviews at sf0.01 are too few for unregularised LR to
    # beat the majority share; the law is checked on the next scale up.
    rows = getattr(reviews, job)(spark, sf01).collect()
    train, _ = reviews._split(spark, sf01)
    seen = {r["rating"] for r in train.select("rating").distinct().collect()}
    assert all(r["prediction"] in seen for r in rows)
    top = train.groupBy("rating").count().orderBy(F.desc("count")).first()["count"] / train.count()
    assert sum(r["rating"] == r["prediction"] for r in rows) / len(rows) > top


def test_label_cleaning_rules(spark):
    # Ratings and texts made up for the test.
    df = spark.createDataFrame([(1, "  ok  ", "4.0"), (2, "fine", " 5"), (3, "x", "five"),
                                (4, "   ", "3"), (5, None, "2"), (6, "good", None), (7, "y", "4.5")],
                               "review_id bigint, review_text string, rating string")
    got = fe.clean_labeled_text(df, "review_text", "rating").where("reason IS NULL") \
            .select("review_id", "review_text", "rating").collect()
    assert [tuple(r) for r in sorted(got)] == [(1, "ok", 4), (2, "fine", 5)]


def test_duck_rows_helper_reads_tables(sf001):
    cols, rows = duck_rows("SELECT count(*) AS n FROM reviews", sf001)
    assert cols == ["n"] and rows[0][0] > 0


def test_latest_book_rating_follows_stored_order(spark, odd_dir):
    import os

    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(odd_dir, "ratings.parquet")).to_pylist()
    want = {}
    for row in table:
        want[(row["user_id"], row["book_id"])] = row["rating"]
    got = {(r["user_id"], r["book_id"]): r["rating"] for r in ratings.latest_book_rating(spark, odd_dir).collect()}
    assert got == want


def test_frequent_itemsets_from_baskets_table(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["b", "c"])],
                                    "member int, items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(baskets, 0.5).collect()}
    assert got == {("a",): 2, ("b",): 2}


@pytest.mark.parametrize("block", [500, 7])  # the second joins the clusters' summaries in many blocks
def test_silhouette_of_many_clusters(spark, monkeypatch, block):
    monkeypatch.setattr(metrics, "CLUSTERS", block)
    draw = np.random.default_rng(2)
    points, cluster = draw.normal(size=(300, 2)), draw.integers(0, 60, 300)
    square = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = []
    for i in range(300):
        own = (cluster == cluster[i]).sum() - 1
        means = {c: square[i, cluster == c].mean() for c in set(cluster.tolist())}
        a = means.pop(int(cluster[i])) * (own + 1) / max(own, 1)
        b = min(means.values())
        scores.append((b - a) / max(a, b) if own else 0)
    df = spark.createDataFrame([(float(x), float(y), int(c)) for (x, y), c in zip(points, cluster)], "x double, y double, c int")
    got = metrics.silhouette(df, ["x", "y"], "c").first()
    assert (got["n"], got["clusters"]) == (300, len(set(cluster.tolist())))
    assert got["silhouette"] == pytest.approx(np.mean(scores))


def test_silhouette_of_ten_thousand_clusters(spark):
    df = spark.range(20_000).selectExpr("cast(id div 2 as double) * 10 + id % 2 as x", "id div 2 as c")
    got = metrics.silhouette(df, ["x"], "c").first()
    assert got["clusters"] == 10_000 and got["silhouette"] == pytest.approx(0.99, abs=0.01)
