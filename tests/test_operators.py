"""Unit tests of the relational operators and cleaning helpers on rows the tests build."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions import (clean_label, node_color, parse_count, parse_month, parse_time,
                              parse_whole_number, split_field)
from quarry.operators import aggregates as agg
from quarry.operators import joins
from quarry.operators import relational as rel
from quarry.operators.snapshots import SnapshotTable
from quarry.sources import parse_delimited, read_csv_back, write_csv, write_lines


def test_count_parsing(spark):
    df = spark.createDataFrame([("1,090",), (" 12 ",), ("NaN",), ("",), (None,), ("3.5",)], "v string")
    got = [r[0] for r in df.select(parse_count("v")).collect()]
    assert got == [1090, 12, None, None, None, None]


def test_time_label_and_number_parsing(spark):
    df = spark.createDataFrame([("4/2/2018 7:05", " PHOTO ", "4.0", "2018-04"),
                                ("2018-04-31 7:05", "", "five", "2018-4"),
                                ("4/22/2018", None, " 5", None)], "t string, k string, r string, m string")
    rows = df.select(parse_time("t").alias("t"), clean_label("k").alias("k"),
                     parse_whole_number("r").alias("r"), parse_month("m").alias("m")).collect()
    assert rows[0]["t"] == dt.datetime(2018, 4, 2, 7, 5) and rows[0]["k"] == "photo"
    assert rows[0]["r"] == 4 and rows[0]["m"] == dt.date(2018, 4, 1)
    assert rows[1]["t"] is None and rows[1]["k"] is None and rows[1]["r"] is None and rows[1]["m"] is None
    assert rows[2]["t"] is None and rows[2]["r"] == 5


def test_joins_multiply_duplicate_keys_and_keep_unmatched(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 9)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30), ("c", 40)], "k string, x int")
    assert joins.inner_join(left, right, "k").count() == 6
    assert joins.left_join(left, right, "k").count() == 8
    assert joins.right_join(left, right, "k").count() == 7
    full = joins.full_join(left, right, "k")
    assert full.count() == 9 and full.columns == ["k", "x", "x_right"]
    assert {r["k"] for r in full.collect()} == {"a", "b", "c", None}


def test_tagged_join_ignores_other_tags(spark):
    df = spark.createDataFrame([("L", "1", "x"), ("R", "1", "y"), ("Z", "1", "z"), ("R", "2", "w")],
                               "tag string, id string, v string")
    rows = joins.tagged_join(df, "tag", "L", "R", "id", "full").collect()
    assert sorted((r["id"], r["v"], r["v_right"]) for r in rows) == [("1", "x", "y"), ("2", None, "w")]


def test_either_key_join_has_no_nested_loop(spark):
    trips = spark.createDataFrame([("a", "b"), ("a", "a"), ("c", "d")], "src string, dst string")
    busy = spark.createDataFrame([("a",), ("b",)], "v string")
    out = joins.either_key_join(trips, busy, ["src", "dst"], "v")
    assert sorted((r["vertex"], r["src"], r["dst"]) for r in out.collect()) == [
        ("a", "a", "a"), ("a", "a", "b"), ("b", "a", "b")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_reciprocal_join_counts_pairs(spark):
    e = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "a"), ("c", "c"), ("a", "c")], "src string, dst string")
    got = sorted(tuple(r) for r in joins.reciprocal_join(e).collect())
    assert got == [("a", "b", 2, 1, 2), ("b", "a", 1, 2, 2), ("c", "c", 1, 1, 1)]


def test_top_n_ties_go_to_greater_label_and_cut_exactly(spark):
    rows = [(2018, t) for t in ["photo"] * 3 + ["video"] * 2 + ["link"] * 2 + ["status"]] + [(2019, "link")]
    df = spark.createDataFrame(rows, "year int, kind string")
    got = sorted(tuple(r) for r in agg.top_n_by(df, "year", "kind", 2).collect())
    assert got == [(2018, 1, "photo", 3), (2018, 2, "video", 2), (2019, 1, "link", 1)]
    best = sorted(tuple(r) for r in agg.most_frequent_by(df.where("kind != 'photo'"), "year", "kind").collect())
    assert best == [(2018, "video", 2), (2019, "link", 1)]


def test_sorted_values_numeric_and_text(spark):
    df = spark.createDataFrame([(1, 10000), (1, 3001), (1, 3001), (1, 5)], "y int, v bigint")
    assert rel.sorted_values_by(df, ["y"], "v", above=3000).first()["values"] == [3001, 3001, 10000]
    assert rel.sorted_values_by(df, ["y"], "v", above=3000, numeric=False).first()["values"] == \
        ["10000", "3001", "3001"]


def test_collect_by_orders_and_keeps_repeats(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "z"), (1, 2, "a"), (1, 2, "a"), (2, 1, None)],
                               "k int, o int, v string")
    rows = {r["k"]: r["items"] for r in agg.collect_by(df, "k", "v", ["o"]).collect()}
    assert rows == {1: ["z", "a", "a", "b"]}


def test_extreme_records_and_latest(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (1, 5, 3.0), (0, 9, 1.0), (2, 1, 4.0)], "u int, b int, r double")
    got = {r["which"]: (r["u"], r["b"], r["r"]) for r in agg.extreme_records(df, ["u", "b", "r"]).collect()}
    assert got == {"min": (0, 9, 1.0), "max": (2, 1, 4.0)}


def test_head_ranks_in_total_order(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "a int, b int")
    rows = rel.head(df, 4, [F.col("a").desc(), F.col("b").asc()]).collect()
    assert [(r["rank"], r["a"], r["b"]) for r in rows] == [(1, 2, 2), (2, 2, 5), (3, 2, 8), (4, 1, 1)]


def test_positional_union_and_distinct(spark):
    a = spark.createDataFrame([("x", 1)], "k string, comments int")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "k string, shares int")
    assert rel.union_all(a, b).columns == ["k", "comments"] and rel.union_all(a, b).count() == 3
    assert rel.union_distinct(a, b).count() == 2
    assert set(rel.union_all(a, b, by_name=True).columns) == {"k", "comments", "shares"}


def test_parse_delimited_drops_headers_and_short_lines(spark):
    lines = spark.createDataFrame([("status_id,type",), ("1, photo ",), ("2",)], "value string")
    got = [tuple(r) for r in parse_delimited(lines, ["id", "type"], header_token="status_id").collect()]
    assert got == [("1", "photo"), ("2", None)]
    assert spark.createDataFrame([("a|b",)], "s string").select(split_field("s", "|", 1)).first()[0] == "b"


def test_csv_round_trip_keeps_awkward_text(spark):
    # Text made up for the test: commas, quotes and a line break.
    df = spark.createDataFrame([("a,b", 'say "hi"', "two\nlines", dt.datetime(2020, 1, 2, 3, 4, 5, 123456))],
                               "x string, y string, z string, t timestamp")
    path = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out"))
    assert read_csv_back(spark, path, df.schema).collect() == df.collect()


def test_write_lines_tab_separated(spark):
    df = spark.createDataFrame([("photo", 3), (None, 1)], "k string, n bigint")
    path = write_lines(df, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines"))
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ["\t1", "photo\t3"]


def test_node_color_is_md5_prefix(spark):
    import hashlib
    got = spark.createDataFrame([("harbor loop",)], "s string").select(node_color("s")).first()[0]
    assert got == "#" + hashlib.md5("harbor loop".encode()).hexdigest()[:6]


def test_snapshot_merge_batches_restart_and_replay(spark):
    def t(s):
        return dt.datetime(2020, 1, 1) + dt.timedelta(seconds=s)

    rows = [("p1", "FB2", 1, t(1)), ("p1", "FB3", 2, t(5)), ("p2", "FB2", 3, t(2)),
            ("p2", "FB3", 4, t(2)), ("p1", "FB2", 1, t(1)), ("p3", "FB4", 5, t(9))]
    df = spark.createDataFrame(rows, "status_id string, feed string, v int, loaded_at timestamp")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = SnapshotTable(spark, f"{base}/one", ["status_id"], ["loaded_at", "feed"], "loaded_at")
    whole = sorted(tuple(r) for r in one.apply_in_batches(df, 1).collect())
    many = SnapshotTable(spark, f"{base}/many", ["status_id"], ["loaded_at", "feed"], "loaded_at")
    many.merge(df.where(F.col("loaded_at") <= t(2)))
    restarted = SnapshotTable(spark, f"{base}/many", ["status_id"], ["loaded_at", "feed"], "loaded_at")
    restarted.merge(df)   # a replay of the first batch plus the rest
    restarted.merge(df)   # re-applying changes nothing
    assert sorted(tuple(r) for r in restarted.current().collect()) == whole
    assert whole == [("p1", "FB3", 2, t(5)), ("p2", "FB3", 4, t(2)), ("p3", "FB4", 5, t(9))]
