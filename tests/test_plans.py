"""Plan checks: native jobs stay in the JVM, scans are pruned, filters reach Parquet."""

import importlib

import pytest

NATIVE = ["posts.top_post_types_per_year", "posts.feed_full_join", "posts.post_counts_summary",
          "posts.mean_reactions_by_type", "posts.reactions_index_by_type", "posts_ml.regression_metrics",
          "posts_ml.classification_metrics", "ratings.book_rating_sum_count",
          "ratings.rating_distinct_counts", "ratings.latest_book_rating", "groceries.member_baskets",
          "routes.airport_degree_centrality", "trips.return_trip_pairs", "trips.busy_station_trips",
          "trips.longest_trips", "reviews.review_tf_idf", "sales.monthly_series", "chat.batch_word_count"]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(spark, data_dir, spec):
    mod, name = spec.split(".")
    df = getattr(importlib.import_module(f"quarry.plans.{mod}"), name)(spark, data_dir)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spec", NATIVE)
def test_native_jobs_have_no_python_or_cartesian_nodes(spark, sf0001, spec):
    plan = _plan(spark, sf0001, spec)
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(spark, sf0001, "posts.top_post_types_per_year")
    assert "ReadSchema: struct<status_type:string,status_published:string>" in plan


def test_feed_filters_reach_the_scan(spark, sf0001):
    plan = _plan(spark, sf0001, "posts.feed_inner_join")
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,FB2)" in plan
    assert "EqualTo(feed,FB3)" in plan


def test_keyed_aggregates_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(spark, sf0001, "ratings.book_rating_sum_count")
    assert "partial_sum" in plan and "partial_count" in plan
