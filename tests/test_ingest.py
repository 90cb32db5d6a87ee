"""CSV post files as a stream: equal to one batch however they are cut, replayed or restarted."""

import os
import tempfile

import pytest

from quarry.plans.posts import good_posts
from quarry.sources import SCHEMAS, read_table
from quarry.sources.files import CSV_TEXT_OPTIONS
from quarry.streaming import ingest


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _drop(df, folder, index):
    """Add a table as one CSV file, newer than the ones before it."""
    staging = _folder()
    df.coalesce(1).write.mode("overwrite").options(header=True, **CSV_TEXT_OPTIONS).csv(staging)
    part = next(n for n in os.listdir(staging) if n.endswith(".csv"))
    target = os.path.join(folder, f"{index:04d}.csv")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (1_700_000_000 + index * 10,) * 2)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("files", [1, 5])
def test_equals_the_batch_however_the_rows_are_cut(spark, odd_dir, files):
    posts = read_table(spark, odd_dir, "posts")
    land, work = _folder(), _folder()
    for i, part in enumerate(posts.union(posts.limit(50)).randomSplit([1.0] * files, seed=2)):
        _drop(part, land, i)
    assert _sorted(ingest.csv_post_ingest(spark, land, work)) == _sorted(good_posts(posts))


def test_each_batch_is_cleaned_once(spark, odd_dir, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    posts = read_table(spark, odd_dir, "posts")
    work = _folder()
    ingest.save_new_posts(posts.selectExpr("*", f"cast(null as string) as {ingest.UNREADABLE}"), 0, work)
    assert [ingest.LOADED in columns for columns in kept] == [False, True]
    assert spark.read.parquet(f"{work}/posts").count() == good_posts(posts).count()


def test_files_taken_several_at_a_time_give_the_same_table(spark, odd_dir):
    posts = read_table(spark, odd_dir, "posts")
    land = _folder()
    for i, part in enumerate(posts.union(posts.limit(50)).randomSplit([1.0] * 5, seed=3)):
        _drop(part, land, i)
    assert _sorted(ingest.csv_post_ingest(spark, land, _folder(), files_per_trigger=2)) == _sorted(good_posts(posts))


def _post(spark, number, kind="photo", published="1/2/2018 7:05", reactions="1"):
    row = spark.sql("select timestamp'2024-03-04 00:00:00.000123' as t").first()["t"]
    return (number, "FB2", kind, published, reactions, "0", None, "1", "0", "0", "0", "0", "0", row)


def test_restart_and_replay_repeat_and_lose_nothing(spark):
    land, work, schema = _folder(), _folder(), SCHEMAS["posts"]
    # Posts made up for the test: signs that CSV must quote, and text that looks like a header.
    odd = [_post(spark, 'a,"b"\nc'), _post(spark, " status_id "), _post(spark, "a")]
    _drop(spark.createDataFrame(odd, schema), land, 0)
    assert ingest.csv_post_ingest(spark, land, work).count() == 3
    bad = [_post(spark, "x", kind=None), _post(spark, "y", published="?"), _post(spark, "z", reactions="NaN")]
    second = spark.createDataFrame([*odd, *bad, _post(spark, "b"), _post(spark, "b")], schema)
    _drop(second, land, 1)
    with open(os.path.join(land, "0002.csv"), "w") as torn:  # a file cut off within its only line
        torn.write(",".join(schema.names) + "\nq,FB2,photo\n")
    os.utime(torn.name, (1_700_000_020,) * 2)
    want = _sorted(good_posts(spark.createDataFrame([*odd, _post(spark, "b")], schema)))
    assert _sorted(ingest.csv_post_ingest(spark, land, work)) == want
    reasons = {(r["status_id"], r["reason"]) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert reasons == {("x", "status_type missing"), ("y", "status_published unreadable"),
                       ("z", "count unreadable: num_reactions"), ("q", "line unreadable")}
    # The second batch once more, as after a failure before its commit.
    raw = second.selectExpr("*", f"cast(null as string) as {ingest.UNREADABLE}")
    ingest.save_new_posts(raw, 1, work)
    assert _sorted(ingest.csv_post_ingest(spark, land, work)) == want


def test_unrated_reviews_get_the_same_ratings_however_they_arrive(spark):
    from quarry.plans.reviews import fit_rating_model
    from quarry.streaming import jobs
    schema = SCHEMAS["reviews"]

    def review(number, text, rating):  # made up for the test
        return (number, 1, 30, None, text, rating, 1, 0, "d", "d", "c")
    rated = [review(i, f"{'lovely soft' if i % 2 else 'awful torn'} dress {i % 7}", "5" if i % 2 else " 1.0") for i in range(60)]
    unrated = [review(100 + i, text, rating) for i, (text, rating) in enumerate(
        [(" lovely soft dress ", "five"), ("awful torn dress", None), ("lovely soft dress", ""), (" ", "?"), (None, None), ("awful torn", "5d")])]
    model = fit_rating_model(spark.createDataFrame(rated, schema), _folder())
    results = []
    for cuts in ([rated + unrated], [unrated[:1], rated + unrated[1:3], unrated[3:]]):
        land, work = _folder(), _folder()
        for i, rows in enumerate(cuts):  # the stream stops and starts again after every file
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
            found = jobs.unrated_reviews(spark, land, model, work)
        results.append(_sorted(found))
    assert results[0] == results[1] == [(100, "lovely soft dress", 5), (101, "awful torn dress", 1),
                                        (102, "lovely soft dress", 5), (105, "awful torn", 1)]
