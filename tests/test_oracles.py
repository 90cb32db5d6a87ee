"""Every job that has a DuckDB statement must return exactly its rows."""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["posts_ml", "ratings", "groceries", "routes", "trips", "reviews", "sales", "chat"]


def _cases():
    for mod_name in MODULES:
        jobs = importlib.import_module(f"quarry.plans.{mod_name}")
        sql = importlib.import_module(f"quarry.plans.{mod_name}_sql")
        for const in dir(sql):
            if const.endswith("_SQL") and hasattr(jobs, const[:-4].lower()):
                yield pytest.param(mod_name, const[:-4].lower(), id=f"{mod_name}.{const[:-4].lower()}")


CASES = list(_cases())


@pytest.mark.parametrize("mod_name,name", CASES)
def test_job_matches_sql(spark, sf001, mod_name, name):
    jobs = importlib.import_module(f"quarry.plans.{mod_name}")
    sql = importlib.import_module(f"quarry.plans.{mod_name}_sql")
    assert_same(getattr(jobs, name)(spark, sf001), getattr(sql, f"{name.upper()}_SQL"), sf001)


ODD = ["ratings.rating_distinct_counts", "ratings.extreme_ratings", "groceries.member_baskets",
       "groceries.member_item_lists", "routes.airport_degree_centrality", "routes.airport_pagerank",
       "routes.route_triplets", "trips.busy_station_trips", "trips.return_trip_pairs",
       "trips.longest_trips", "reviews.clean_review_labels", "sales.monthly_series",
       "sales.series_time_split", "chat.batch_word_count", "posts_ml.classification_metrics",
       "posts_ml.type_one_hot"]


@pytest.mark.parametrize("case", ODD)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, case):
    mod_name, name = case.split(".")
    jobs = importlib.import_module(f"quarry.plans.{mod_name}")
    sql = importlib.import_module(f"quarry.plans.{mod_name}_sql")
    assert_same(getattr(jobs, name)(spark, odd_dir), getattr(sql, f"{name.upper()}_SQL"), odd_dir)


def test_every_module_has_oracle_cases():
    covered = {c.values[0] for c in CASES}
    assert covered == set(MODULES)
