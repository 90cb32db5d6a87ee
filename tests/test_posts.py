import datetime

import pytest

from quarry.operators.snapshots import SnapshotTable
from quarry.plans import posts, posts_sql
from tests.oracle import assert_same

ORACLE_JOBS = [
    "feed_inner_join", "feed_left_join", "feed_right_join", "feed_full_join",
    "feed_union_summary", "distinct_post_rows", "post_counts_summary", "posts_csv_export",
    "clean_post_export", "post_snapshot_merge", "top_post_types_per_year",
    "commonest_post_type_per_year", "post_type_counts", "mean_reactions_by_type",
    "page_monthly_report", "bin_posts_2018", "active_months_2018", "reactions_above_threshold_by_year",
    "reactions_index_by_type", "popular_posts", "ranked_reactions_by_year", "reaction_postings_by_type",
]


@pytest.mark.parametrize("name", ORACLE_JOBS)
def test_post_job_matches_sql(spark, sf001, name):
    df = getattr(posts, name)(spark, sf001)
    assert_same(df, getattr(posts_sql, f"{name.upper()}_SQL"), sf001)


@pytest.mark.parametrize("name", ["clean_post_export", "top_post_types_per_year",
                                  "feed_full_join", "post_counts_summary",
                                  "reactions_index_by_type", "reaction_postings_by_type",
                                  "post_snapshot_merge"])
def test_post_job_on_odd_rows(spark, odd_dir, name):
    df = getattr(posts, name)(spark, odd_dir)
    assert_same(df, getattr(posts_sql, f"{name.upper()}_SQL"), odd_dir)


def test_bins_are_written_one_folder_per_type(spark, sf0001):
    import os

    from quarry.session import job_path
    rows = posts.bin_posts_2018(spark, sf0001).select("bin").distinct().collect()
    folder = job_path(spark, sf0001, "posts_bins_2018").removeprefix("file:")
    written = sorted(n for n in os.listdir(folder) if n.startswith("bin="))
    assert written == sorted(f"bin={r['bin']}" for r in rows) and written


def test_quarantine_holds_every_bad_row_with_a_reason(spark, sf001):
    from quarry.session import job_path
    good = posts.clean_post_export(spark, sf001).count()
    bad = spark.read.parquet(job_path(spark, sf001, "posts_quarantine"))
    assert bad.where("reason IS NULL").count() == 0
    raw = posts.raw_posts(spark, sf001)
    flagged = raw.withColumn("reason", posts.bad_row_reason(raw)).where("reason IS NOT NULL").count()
    assert bad.count() == flagged and good > 0


def test_types_in_lines_skip_repeated_headers(spark):
    head = "status_id\tfeed\tstatus_type\tstatus_published"
    lines = [head, "1\tFB2\t Photo \t1/2/2018 3:04", "2\tFB2\tphoto\t12/31/2018 23:59", head,
             "3\tFB3\tvideo\t1/1/2018 0:00", "4\tFB3\t\t1/1/2018 0:00", "5\tFB3\tlink", ""]
    got = posts.top_types_in_lines(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert sorted(map(tuple, got)) == [(2018, 1, "photo", 2), (2018, 2, "video", 1)]


def test_bins_of_a_year_without_posts_are_empty(spark, sf0001):
    assert posts.bin_posts_2018(spark, sf0001, year=2031).count() == 0


def test_late_rows_and_repeated_batches_in_a_snapshot(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "k string, t timestamp, v int")
    at = lambda hour: datetime.datetime(2020, 1, 1, hour)
    table = lambda: SnapshotTable(spark, scratch + "/t", ["k"], ["t", "v"], "t")
    table().merge(rows(("a", at(5), 1), ("b", at(5), 1)))
    late = rows(("c", at(5), 1), ("a", at(5), 2), ("b", at(1), 9))
    for _ in range(2):  # a restarted process goes on with the same folder, and may repeat a batch
        table().merge(late)
        assert {(r["k"], r["v"]) for r in table().current().collect()} == {("a", 2), ("b", 1), ("c", 1)}


def test_monthly_report_of_gaps_repeats_and_later_loads(spark, scratch):
    from quarry.sources import SCHEMAS
    # Posts made up for the test: id, date, reactions, day of loading.
    seen = [("p_1", "1/5/2018 1:00", "10", 1), ("p_1", "1/5/2018 1:00", "10", 1), ("p_1", "1/5/2018 1:00", "20", 2),
            ("p_2", "2/1/2018 0:00", None, 1), ("p_3", "3/31/2018 23:59", "1,000", 1), ("p_4", "3/1/2018 0:00", "1000", 1),
            ("p_5", "5/1/2018 0:00", "7", 1), ("p_6", "12/1/2018 0:00", "4", 1), ("p_7", "1/1/2019 0:00", "6", 1),
            ("q", "2/1/2018 0:00", "3", 1), ("q_9", "unknown", "5", 1), ("p_8", "4/1/2018 0:00", "many", 1)]
    rows = [dict(status_id=k, feed="FB2", status_type="photo", status_published=at, num_reactions=n,
                 loaded_at=datetime.datetime(2020, 1, day)) for k, at, n, day in seen]
    spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS["posts"].names) for r in rows], SCHEMAS["posts"]).write.parquet(f"{scratch}/posts.parquet")
    report = posts.page_monthly_report(spark, scratch)
    got = {(r["page_id"], f"{r['month']:%Y-%m}"): (r["posts"], r["reactions"], r["previous_reactions"], r["change"], r["top_post"])
           for r in report.collect()}
    assert got == {
        ("p", "2018-01"): (1, 20, None, None, "p_1"), ("p", "2018-02"): (1, 0, 20, -1.0, "p_2"),
        ("p", "2018-03"): (2, 2000, 0, None, "p_3"), ("p", "2018-05"): (1, 7, None, None, "p_5"),
        ("p", "2018-12"): (1, 4, None, None, "p_6"), ("p", "2019-01"): (1, 6, 4, 0.5, "p_7"),
        ("q", "2018-02"): (1, 3, None, None, "q")}
    # Posts are read once, and grouped by their id and then by month, never by whole rows.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and plan.count("Aggregate [") == 2
