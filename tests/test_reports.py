"""Reports for stores, departments and the route dashboard against small examples worked out by hand."""

import datetime as dt
import os

from quarry.operators import baskets as bk
from quarry.plans import groceries, reviews, routes, trips
from quarry.sources import SCHEMAS


def _folder(spark, scratch, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_suggestions_follow_the_rules_a_basket_holds(spark):
    rules = spark.createDataFrame([(["a"], "b"), (["a", "b"], "c"), (["b", "d"], "a"), (["a", "d"], "e"), (["z"], "a")],
                                  "antecedent array<string>, consequent string")
    baskets = [["a"], ["a", "b"], ["a", "b", "d"], ["q"], [], ["a"]]
    df = spark.createDataFrame(list(enumerate(baskets)), "n int, items array<string>")
    got = {r["n"]: r["suggestions"] for r in bk.suggest_items(rules, df, "n").collect()}
    assert got == {0: ["b"], 1: ["c"], 2: ["c", "e"], 3: [], 4: [], 5: ["b"]}


def test_typed_baskets_keep_a_row_each(spark, sf001):
    member = groceries.member_baskets(spark, sf001).first()
    typed = [member["items"], [" Butter/BUNS ", "butter"], ["no such thing"], [], ["butter", "buns"]]
    rows = {r["basket"]: r for r in groceries.new_basket_suggestions(spark, sf001, typed).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[2]["items"] == rows[5]["items"] == ["buns", "butter"] and rows[2]["suggestions"] == rows[5]["suggestions"]
    assert rows[3]["suggestions"] == rows[4]["suggestions"] == rows[4]["items"] == []
    whole = groceries.basket_completions(spark, sf001).where(f"member_number = {member['member_number']}").first()
    assert rows[1]["suggestions"] == whole["suggestions"]


def test_words_that_speak_against_a_garment(spark, scratch):
    def review(number, text, recommended, department):  # made up for the test
        return (number, 1, 30, None, text, "?", recommended, 0, "d", department, "c")
    path = _folder(spark, scratch, reviews=[
        review(1, "Torn torn dress", 0, "Tops"), review(2, " the DRESS fits ", 1, "Tops"), review(3, "fits", 1, "Tops"),
        review(4, "torn", None, "Tops"), review(5, "  ", 0, "Tops"), review(6, "torn", 0, None)])
    got = {(r[0], r[1]): tuple(r)[2:] for r in reviews.review_objections(spark, path).collect()}
    assert got == {("Tops", "torn"): (1, 0, (2 / 3) / (1 / 4)), ("Tops", "dress"): (1, 1, (2 / 3) / (2 / 4)),
                   ("Tops", "fits"): (0, 2, (1 / 3) / (3 / 4)), (None, "torn"): (1, 0, (2 / 3) / (1 / 2))}


def test_peak_use_carries_trips_over_midnight(spark, scratch):
    def trip(number, start, stop):
        day = dt.datetime(2024, 1, 1)
        return (number, day + dt.timedelta(hours=start), day + dt.timedelta(hours=stop), 1, "", 1, "", 2, "", "", None, None, None)
    # Two trips last into the second day; on the third, one starts as another stops.
    rows = [trip(1, 20, 30), trip(2, 22, 26), trip(2, 22, 26), trip(3, 40, 41), trip(4, 50, 51), trip(5, 51, 52), trip(6, 60, 59)]
    got = {r["day"].day: (r["trips"], r["peak"], r["peak_at"].hour) for r in trips.fleet_peak_use(spark, _folder(spark, scratch, trips=rows)).collect()}
    assert got == {1: (2, 2, 22), 2: (1, 2, 0), 3: (2, 1, 2)}


def test_dashboard_joins_the_graph_reports(spark, sf001):
    rows = {r["id"]: r for r in routes.airport_network_dashboard(spark, sf001).collect()}
    assert len(rows) == routes.route_graph_size(spark, sf001).first()["vertices"]
    degrees = {r["id"]: (r["in_degree"], r["out_degree"]) for r in routes.airport_degree_centrality(spark, sf001).collect()}
    labels = {r["id"]: r["label"] for r in routes.airport_communities(spark, sf001).collect()}
    ranks = {r["id"]: r["pagerank"] for r in routes.airport_pagerank(spark, sf001).collect()}
    assert all((r["in_degree"], r["out_degree"]) == degrees[i] and r["community"] == labels[i] for i, r in rows.items())
    assert all(abs(r["pagerank"] - ranks[i]) < 1e-9 for i, r in rows.items())
    assert all(r["community_size"] == list(labels.values()).count(r["community"]) for r in rows.values())
    assert sum(r["name"] is not None for r in rows.values()) > len(rows) / 2
