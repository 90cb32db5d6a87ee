"""CSV records read in parallel blocks, mixed exports, and column types."""

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.column_types import column_types
from quarry.plans import posts, posts_sql
from quarry.functions.numbers import parse_whole_number
from quarry.sources import read_csv, read_fields, read_table, write_csv, write_lines
from quarry.sources.records import fields, mixed_rows, read_records
from tests.oracle import assert_same


def _write(*texts: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, text in enumerate(texts):
        with open(os.path.join(folder, f"{i}.txt"), "w", newline="") as out:
            out.write(text)
    return folder


def _as_csv(rows) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue()


@pytest.fixture()
def small_blocks(spark):
    """Files are split every few bytes, so that records and quotes span many blocks."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_equal_those_of_a_plain_parser(spark, small_blocks):
    pick = random.Random(1)
    cells = ["a", "", ' "x" ', "two\nlines", "\n\n", ",", '"', "b" * 60, "é\r\n", "status_id", '\n"\n' * 9]
    files = [[[pick.choice(cells) for _ in range(3)] for _ in range(40)] for _ in range(2)]
    path = _write(*map(_as_csv, files))
    got = read_records(spark, path).select(fields(F.col("value"), 3)).collect()
    want = [tuple(c or None for c in row) for rows in files for row in rows]
    assert sorted((tuple(r[0]) for r in got), key=repr) == sorted(want, key=repr)


def test_each_export_is_read_by_its_own_header(spark, small_blocks):
    # Rows made up for the test: one has the header's words in its fields, and one export has no header.
    text = _as_csv([["B", "x", "y"], ["A", "1", "x"], ["A", "y", "z", "x"], ["A", "2", "status\nid", ""],
                    ["A", "y", "z", "x"], ["B", "x", "3"], ["C", "1", "2"], ["B", "x", "y"]])
    rows = mixed_rows(read_records(spark, _write(text)), ["x", "y", "z"]).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [("A", None, "1", "x"), ("A", None, "2", "status\nid"), ("B", "x", "3", None)], key=repr)


def _column(spark, values):
    types = column_types(spark.createDataFrame([(v, None) for v in values], "a string, b string"))
    return {r["column_name"]: tuple(r)[1:] for r in types.collect()}


def test_column_types_of_odd_values(spark):
    # 19 values that fit and one that does not are 95%.
    nineteen = [str(i) for i in range(19)]
    assert _column(spark, [*nineteen, "x", " ", None])["a"] == ("bigint", 20, 20, 1)
    assert _column(spark, [*nineteen[:-1], "x", "y"])["a"] == ("string", 20, 20, 0)
    assert _column(spark, ["1", " 1 ", "-2.50", "9" * 30])["a"] == ("double", 4, 3, 0)
    assert _column(spark, ["1/2/2018 7:05", "12/31/2018 23:59"])["a"] == ("timestamp", 2, 2, 0)
    assert _column(spark, ["5d", "1e3", "+1", "٣", "1\n"])["a"] == ("string", 5, 5, 0)
    assert _column(spark, [])["a"] == _column(spark, ["1"])["b"] == ("string", 0, 0, 0)


def test_column_types_of_an_export_match_sql(spark, odd_dir, scratch):
    path = write_csv(read_table(spark, odd_dir, "posts").drop("loaded_at"), scratch)
    assert_same(column_types(read_csv(spark, path)), posts_sql.CSV_COLUMN_TYPES_SQL, odd_dir)


def test_growth_between_mixed_exports_matches_sql(spark, odd_dir):
    table = read_table(spark, odd_dir, "posts").where("feed in ('FB2', 'FB3')").drop("num_shares")
    names = [c for c in table.columns if c != "feed"]
    rows = [[r["feed"], *[r[c] for c in names]] for r in table.collect()]
    text = _as_csv([[feed, *names] for feed in ("FB2", "FB3")] + rows + [["FB3", *names]])
    assert_same(posts.export_growth(read_records(spark, _write(text))), posts_sql.EXPORT_GROWTH_SQL, odd_dir)


def test_lines_give_back_every_sign(spark, scratch):
    rows = [("a\tb", "1"), ("\\t", "\\"), ("x\\\n\r\n", None), ("\\\\n\t\t", "|")]
    df = spark.createDataFrame(rows, "k string, v string")
    for sep in ("\t", "|"):
        back = read_fields(spark, write_lines(df, scratch, sep), ["k", "v"], sep)
        assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_whole_numbers_take_no_type_suffix(spark):
    texts = ["5", " 4.0 ", "-3", "1e1", "5d", "5f", "0x10", "5.5", "", "NaN", None, "3\n", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_whole_number("t")).collect()] == [5, 4, -3, 10] + [None] * 9
