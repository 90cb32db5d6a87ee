"""Stream jobs equal their batch result, survive a restart, and drop late data by the rules."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quarry.sources import SCHEMAS
from quarry.streaming import jobs
from quarry.streaming import transforms as tr


def _landing():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _drop(spark, rows, schema, folder, index):
    """Add one Parquet file to a landing folder, newer than the ones before it."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    part = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
    target = os.path.join(folder, f"{index:04d}.parquet")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def _chat(i, seconds, text):
    return (i, T0 + dt.timedelta(seconds=seconds), T0 + dt.timedelta(seconds=seconds), text)


# Chat lines made up for the test: case, doubled spaces, an empty line and a repeat.
CHAT_A = [_chat(1, 1, "hello world"), _chat(2, 2, "Hello  world"), _chat(3, 3, "")]
CHAT_B = [_chat(4, 20, "world hello"), _chat(4, 20, "world hello"), _chat(5, 21, " padded ")]
CHAT_C = [_chat(6, 40, "late hello"), _chat(7, 2, "very late")]


def test_word_counts_stream_equals_batch_and_restarts(spark):
    land, work = _landing(), _landing()
    schema = SCHEMAS["chat_lines"]
    _drop(spark, CHAT_A, schema, land, 0)
    _drop(spark, CHAT_B, schema, land, 1)
    first = {r["word"]: r["n"] for r in jobs.word_counts(spark, land, work).collect()}
    _drop(spark, CHAT_C, schema, land, 2)
    final = {r["word"]: r["n"] for r in jobs.word_counts(spark, land, work).collect()}
    batch_all = spark.createDataFrame(CHAT_A + CHAT_B + CHAT_C, schema)
    want = {r["word"]: r["n"] for r in tr.stream_word_count(batch_all).collect()}
    assert final == want
    assert first["hello"] == 3 and want["Hello"] == 1 and want[""] == 4
    assert want["hello"] == 4


def test_state_has_few_partitions_however_many_the_session_shuffles_into(spark):
    land, work, name = _landing(), _landing(), "spark.sql.shuffle.partitions"
    _drop(spark, CHAT_A, SCHEMAS["chat_lines"], land, 0)
    before = spark.conf.get(name)
    spark.conf.set(name, "50")
    try:
        assert jobs.word_counts(spark, land, work).count() == 4
        assert spark.conf.get(name) == "50"
    finally:
        spark.conf.set(name, before)
    parts = [n for n in os.listdir(f"{work}/checkpoint/state/0") if n.isdigit()]
    assert 0 < len(parts) <= 2 * spark.sparkContext.defaultParallelism


def _window_bounds(lines):
    """Per (window start, word): counts over surely-counted lines and over all lines."""
    lo, hi = {}, {}
    latest = None
    for _, _, sent, text in lines:
        sure = latest is None or sent >= latest - dt.timedelta(seconds=10)
        latest = sent if latest is None else max(latest, sent)
        epoch = int((sent - dt.datetime(1970, 1, 1)).total_seconds())
        for start in (epoch - epoch % 5 - 5, epoch - epoch % 5):
            w = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=start)
            for word in text.split(" "):
                hi[(w, word)] = hi.get((w, word), 0) + 1
                if sure:
                    lo[(w, word)] = lo.get((w, word), 0) + 1
    return lo, hi


def test_window_counts_within_late_data_bounds(spark):
    land, work = _landing(), _landing()
    schema = SCHEMAS["chat_lines"]
    for i, rows in enumerate([CHAT_A, CHAT_B, CHAT_C]):
        _drop(spark, rows, schema, land, i)
    got = {(r["window_start"], r["word"]): r["n"] for r in jobs.window_word_counts(spark, land, work).collect()}
    lo, hi = _window_bounds(CHAT_A + CHAT_B + CHAT_C)
    assert set(lo) <= set(got) <= set(hi)
    assert all(lo.get(k, 0) <= n <= hi[k] for k, n in got.items())
    assert got[(T0 + dt.timedelta(seconds=15), "world")] == 2


def _post(sid, loaded_seconds, published="1/2/2018 7:05", kind="photo"):
    return (sid, "FB2", kind, published, "1", "0", None, "1", "0", "0", "0", "0", "0",
            T0 + dt.timedelta(seconds=loaded_seconds))


def test_final_counts_emit_each_key_once_after_the_watermark(spark):
    land, work = _landing(), _landing()
    schema = SCHEMAS["posts"]
    _drop(spark, [_post("a", 0), _post("b", 0), _post("c", 5, kind="video")], schema, land, 0)
    _drop(spark, [_post("d", 30), _post("e", 31, published=None)], schema, land, 1)
    out = jobs.final_counts_csv(spark, land, work, trigger="1 second").collect()
    got = {(r["time_of_day"], r["status_type"], r["loaded_at"]): r["n"] for r in out}
    assert got == {("7:05", "photo", T0): 2, ("7:05", "video", T0 + dt.timedelta(seconds=5)): 1}
    # Restart with one more file: earlier keys are not written again, later ones become final.
    _drop(spark, [_post("f", 60)], schema, land, 2)
    again = jobs.final_counts_csv(spark, land, work, trigger="1 second").collect()
    keys = [(r["time_of_day"], r["status_type"], r["loaded_at"]) for r in again]
    assert len(keys) == len(set(keys))
    assert ("7:05", "photo", T0 + dt.timedelta(seconds=30)) in keys
    assert (None, "photo", T0 + dt.timedelta(seconds=31)) in keys


def test_daily_type_counts_stream_equals_batch(spark, sf0001):
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(os.path.join(sf0001, "posts.parquet"))
    land, work = _landing(), _landing()
    ordered = posts.orderBy("loaded_at").withColumn("__part", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at")))
    for i in range(3):
        rows = ordered.where(F.col("__part") == i + 1).drop("__part").collect()
        _drop(spark, rows, SCHEMAS["posts"], land, i)
    got = {(r["published_date"], r["status_type"]): r["n"] for r in jobs.daily_type_counts(spark, land, work).collect()}
    want = {(r["published_date"], r["status_type"]): r["n"] for r in tr.stream_daily_counts(posts).collect()}
    assert got == want


def test_hourly_station_starts_windows(spark):
    land, work = _landing(), _landing()
    schema = SCHEMAS["trips"]

    def trip(i, minutes, station):
        start = T0 + dt.timedelta(minutes=minutes)
        return (i, start, start, 1, "60.0", station, "s", 2, "t", "Subscriber", None, None, 1.0)
    _drop(spark, [trip(1, 5, 10), trip(2, 50, 10), trip(3, 70, 11)], schema, land, 0)
    _drop(spark, [trip(4, 200, 10), trip(5, 10, 10)], schema, land, 1)
    got = {(r["window_start"], r["from_station_id"]): r["n"]
           for r in jobs.hourly_station_starts(spark, land, work).collect()}
    assert got[(T0 + dt.timedelta(hours=1), 11)] == 1
    assert got[(T0 + dt.timedelta(hours=3), 10)] == 1
    # The trip 10 minutes in arrived after one at 200 minutes: it may be dropped, or counted.
    assert got[(T0, 10)] in (2, 3)


def test_socket_plan_builds_without_opening_a_port(spark):
    df = jobs.socket_word_count(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["word", "n"]


def test_arrival_stamps_restart_without_duplicates(spark):
    land, work = _landing(), _landing()
    schema = SCHEMAS["chat_lines"]
    _drop(spark, CHAT_A, schema, land, 0)
    first = jobs.arrival_stamp(spark, land, work).collect()
    _drop(spark, CHAT_C, schema, land, 1)
    rows = jobs.arrival_stamp(spark, land, work).collect()
    assert len(first) == len(CHAT_A) and len(rows) == len(CHAT_A) + len(CHAT_C)
    assert sorted(r["line_id"] for r in rows) == sorted(r[0] for r in CHAT_A + CHAT_C)
    assert all(r["arrived_at"] is not None for r in rows)
    # Rows of one micro-batch share its processing time; the two runs differ.
    assert len({r["arrived_at"] for r in rows}) == 2


def test_stream_run_to_memory_for_inspection(spark):
    from quarry.streaming import runners
    land = _landing()
    _drop(spark, CHAT_A + CHAT_B, SCHEMAS["chat_lines"], land, 0)
    lines = runners.stream_files(spark, land, SCHEMAS["chat_lines"])
    query = runners.stream_run(tr.stream_word_count(lines), "complete", "chat_words_inspect",
                               _landing(), timeout=8)
    assert not query.isActive
    got = {r["word"]: r["n"] for r in spark.table("chat_words_inspect").collect()}
    want = {r["word"]: r["n"] for r in tr.stream_word_count(
        spark.createDataFrame(CHAT_A + CHAT_B, SCHEMAS["chat_lines"])).collect()}
    assert got == want
