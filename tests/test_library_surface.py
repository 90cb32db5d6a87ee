"""Small checks of the remaining library surface on rows the tests build."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import (calendar_parts, cast_lenient, recode, round_to, strip_text,
                              unique_items)
from quarry.operators import aggregates as agg
from quarry.operators import custom
from quarry.operators import features as fe
from quarry.operators import relational as rel
from quarry.sources import from_rows, read_csv, read_csv_inferred, read_lines


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_and_line_sources(spark):
    path = os.path.join(_folder(), "in.csv")
    with open(path, "w") as fh:
        fh.write('id,name,n\n1,"a, b",3\n2,c,x\n')
    typed = read_csv(spark, path, "id int, name string, n string").collect()
    assert [tuple(r) for r in typed] == [(1, "a, b", "3"), (2, "c", "x")]
    assert read_csv(spark, path).schema.simpleString() == "struct<id:string,name:string,n:string>"
    assert dict(read_csv_inferred(spark, path).dtypes)["id"] == "int"
    lines = read_lines(spark, path, min_partitions=2)
    assert lines.count() == 3 and lines.rdd.getNumPartitions() >= 2
    assert from_rows(spark, [(1, "x")], "k int, v string", partitions=2).count() == 1


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("\t photo \n", dt.datetime(2019, 6, 2, 13, 5), ["a", "b", "a"], 2.675, "12")],
                               "s string, t timestamp, xs array<string>, v double, c string")
    parts = calendar_parts("t")
    row = df.select(strip_text("s").alias("spaces"), strip_text("s", all_whitespace=True).alias("all"),
                    recode(F.lit("photo"), {"photo": "Photo"}).alias("known"),
                    recode(F.lit("gif"), {"photo": "Photo"}).alias("unknown"),
                    unique_items("xs").alias("u"), round_to("v", 2).alias("r"),
                    cast_lenient("c", "int").alias("ci"), cast_lenient("s", "int").alias("bad"),
                    *[c.alias(k) for k, c in parts.items()]).first()
    assert row["spaces"] == "\t photo \n" and row["all"] == "photo"
    assert row["known"] == "Photo" and row["unknown"] is None
    assert row["u"] == ["a", "b"] and row["r"] == 2.68 and row["ci"] == 12 and row["bad"] is None
    assert (row["year"], row["month"], row["hour"], row["weekday"]) == (2019, 6, 13, 1)


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", "10"), (2, None, "x"), (3, "c", None), (3, "c", None)],
                               "id int, k string, v string")
    assert rel.project(df, ["id", "k"], rename={"k": "key"}).columns == ["id", "key"]
    assert rel.derive(df, one=F.lit(1)).columns[-1] == "one"
    assert rel.cast_columns(df, {"v": "int"}).where("v IS NULL").count() == 3
    assert rel.filter_above(df, "v", 5).count() == 1
    assert rel.filter_equals(df, "id", [1, 2]).count() == 2 and rel.filter_equals(df, "id", 3).count() == 2
    assert rel.filter_expr(df, "id > 1 AND k IS NOT NULL").count() == 2
    assert rel.drop_nulls(df).count() == 1 and rel.drop_nulls(df, ["k"]).count() == 3
    assert rel.fill_nulls(df, "?", ["k"]).where("k = '?'").count() == 1
    assert rel.distinct_rows(df).count() == 3
    assert [r["id"] for r in rel.sort_rows(df, ["id"], ascending=False).collect()] == [3, 3, 2, 1]
    words = spark.createDataFrame([("a b  c",)], "s string")
    assert [r[0] for r in rel.explode_tokens(words, "s").collect()] == ["a", "b", "", "c"]
    ts = spark.createDataFrame([(dt.datetime(2018, 3, 1),), (dt.datetime(2018, 4, 2),),
                                (dt.datetime(2017, 5, 1),)], "t timestamp")
    assert sorted(r[0] for r in rel.distinct_periods(ts, "t", 2018).collect()) == [3, 4]


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 1, 1), ("b", 2, 2), ("b", None, 5)],
                               "k string, v int, o int")
    assert agg.count_rows(df).first()["n"] == 4 and agg.count_rows(df, "v").first()["n"] == 3
    assert agg.count_distinct(df, ["v"]).first()["n"] == 2 and agg.count_distinct(df).first()["n"] == 4
    fl = agg.first_last(df, "k", ["o"]).first()
    assert (fl["first"], fl["last"]) == ("a", "b")
    assert tuple(agg.min_max(df, "v").first()) == (1, 2)
    assert agg.total(df, "v").first()[0] == 4 and agg.total_distinct(df, "v").first()[0] == 3
    assert abs(agg.mean(df, "v").first()[0] - 4 / 3) < 1e-12
    assert {tuple(r) for r in agg.sum_by(df, "k", "v").collect()} == {("a", 2), ("b", 2)}
    assert {tuple(r) for r in agg.mean_by(df, "k", "v").collect()} == {("a", 1.0), ("b", 2.0)}
    assert {r["n"] for r in agg.count_by_value(df.select("k", "v")).collect()} == {2, 1}
    assert [r[0] for r in agg.lookup(df, "k", "a", ["o"]).collect()] == [3, 1]
    assert {tuple(r) for r in agg.latest_by_key(df, ["k"], "v", ["o"]).collect()} == {("a", 1), ("b", None)}
    text = spark.createDataFrame([("x y x",)], "s string")
    assert {tuple(r) for r in agg.token_count(text, "s").collect()} == {("x", 2), ("y", 1)}
    ts = spark.createDataFrame([(dt.datetime(2019, 1, 6, 7),), (dt.datetime(2019, 1, 7, 7),)], "t timestamp")
    assert agg.usage_by_hour(ts, "t").first()["n"] == 2
    assert {r["weekday"] for r in agg.usage_by_weekday(ts, "t").collect()} == {1, 2}


def test_caller_functions(spark):
    df = spark.createDataFrame([(1, "a/b"), (1, "a"), (2, "c")], "k bigint, s string")
    mapped = custom.map_values(df, "s", lambda s: s.str.upper(), "string").collect()
    assert [r["s"] for r in mapped] == ["A/B", "A", "C"]

    def split(batch: pd.DataFrame) -> pd.DataFrame:
        out = batch.assign(item=batch["s"].str.split("/")).explode("item")
        return out[["k", "item"]]
    pieces = custom.flat_map(df, split, "k bigint, item string")
    assert pieces.count() == 4

    def summary(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"k": group["k"].iloc[0], "rows": int(group["n"].sum()),
                              "items": int(len(group))}])
    got = {tuple(r) for r in custom.combine_then_reduce(pieces, ["k"], ["item"], summary,
                                                        "k bigint, rows bigint, items bigint").collect()}
    assert got == {(1, 3, 2), (2, 1, 1)}


def test_feature_helpers(spark):
    df = spark.createDataFrame([(1, "The red dress", "a"), (2, "red red shoes", "b"), (3, "a hat", "a")],
                               "id int, text string, cat string")
    words = fe.remove_stop_words(fe.tokenize(df, "text"), "tokens")
    weighted = fe.tf_idf(words, "words").orderBy("id").collect()
    red = weighted[1]["tfidf"]
    assert red.size > 0 and max(red.values) > 0
    train, test = fe.train_test_split(df, 0.5, seed=7, key=["id"])
    assert train.count() + test.count() == 3
    pipe = fe.feature_pipeline(df, ["cat"], ["id"])
    # Two categories plus the slot for unseen ones, one-hot with the last dropped, plus id.
    assert pipe.transform(df).select("features").first()[0].size == 4


def test_usage_by_hour_is_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 6, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = spark.createDataFrame([(1,)], "x int").select(
            F.lit("2019-01-06 23:30:00+00:00").cast("timestamp").alias("t"))
        assert agg.usage_by_hour(shifted, "t").first()["hour"] == 23
        assert agg.usage_by_weekday(shifted, "t").first()["weekday"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert agg.usage_by_hour(df, "t").first()["hour"] == 23
