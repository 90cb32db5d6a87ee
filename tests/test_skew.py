"""Results stay whole and right when one key holds a third of all rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import graph as gr
from quarry.operators import joins
from quarry.operators.relational import number_by, rank_rows
from quarry.operators.snapshots import latest_per_key


def _hot_edges(n=6000, seed=5):
    rnd = random.Random(seed)
    edges = []
    for i in range(n):
        if i % 3 == 0:
            edges.append(("hub", f"s{rnd.randrange(40)}"))
        else:
            edges.append((f"s{rnd.randrange(40)}", f"s{rnd.randrange(40)}"))
    return edges


def test_hot_vertex_degrees_and_busy_edges(spark):
    edges = _hot_edges()
    g = gr.build_graph(spark.createDataFrame(edges, "src string, dst string").repartition(8), "src", "dst")
    deg = {r["id"]: r["degree"] for r in gr.degree_centrality(g).collect()}
    assert deg["hub"] == 2000
    busy = gr.busy_edges(g, above=300)
    want = sum(len({a, b} & {v for v, d in deg.items() if d > 300}) for a, b in edges)
    assert busy.count() == want


def test_hot_pair_return_trips(spark):
    edges = [("a", "b")] * 3000 + [("b", "a")] * 10 + [("c", "d")] * 5
    e = spark.createDataFrame(edges, "src string, dst string").repartition(8)
    got = {(r["a"], r["b"]): r["pairs"] for r in joins.reciprocal_join(e).collect()}
    assert got == {("a", "b"): 30000, ("b", "a"): 30000}


def test_hot_key_latest_per_key(spark):
    rows = [("hot", i, i % 7) for i in range(5000)] + [(f"k{i}", i, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(8)
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got["hot"] == (4999, 4999 % 7) and len(got) == 101


def test_numbers_within_a_hot_key(spark):
    rows = [(None if i % 5 == 0 else "hot" if i % 3 == 0 else f"k{i % 50}", i % 11, i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, v int, extra int").repartition(8)
    seen = {}
    for r in number_by(df, ["k"], [F.col("v").asc()]).collect():
        seen.setdefault(r["k"], []).append((r["position"], r["v"], r["extra"]))
    assert sorted(x for rows in seen.values() for _, _, x in rows) == list(range(6000))
    for rows in seen.values():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [v for _, v, _ in rows] == sorted(v for _, v, _ in rows)


def test_rank_rows_numbers_every_row_of_a_large_sort(spark):
    n = 2_000_000
    df = spark.range(n).select((F.xxhash64("id") % 1000).alias("score"), "id",
                               F.concat(F.lit("row "), "id").alias("extra"))
    ranked = rank_rows(df, [F.col("score").desc(), F.col("id").asc()])
    got = ranked.agg(F.count("extra"), F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(got) == (n, 1, n, n)
    after = ranked.alias("a").join(ranked.alias("b"), F.expr("a.rank + 1 = b.rank"))
    assert after.where("a.score < b.score or (a.score = b.score and a.id > b.id)").isEmpty()


def test_similar_items_with_a_reader_of_a_third_of_all_rows(spark, monkeypatch):
    import numpy as np

    from quarry.operators import recommend
    monkeypatch.setattr(recommend, "PART", 16)  # the heavy reader's books are dealt to several parts
    draw = np.random.default_rng(3)
    values = {(u, b): float(draw.integers(1, 6)) for u in range(60) for b in draw.choice(120, 4 if u else 120, replace=False)}
    values |= {(u, b): float(1 + (u + b % 2) % 5) for u in range(60, 75) for b in range(6)}
    rows = [(u, int(b), v) for (u, b), v in values.items()]
    got = recommend.similar_items(spark.createDataFrame(rows + rows[:50], "user int, item int, rating double"), "user", "item", "rating")
    users = sorted({u for u, _ in values})
    mean = {u: np.mean([v for (w, _), v in values.items() if w == u]) for u in users}
    want = {}
    for a in range(120):
        found = []
        for b in range(120):
            both = [u for u in users if a != b and (u, a) in values and (u, b) in values]
            x, y = (np.array([values[u, k] - mean[u] for u in both]) for k in (a, b))
            if len(both) >= 10 and min(x @ x, y @ y) >= 1e-9 and round(float(x @ y / np.sqrt((x @ x) * (y @ y))), 6) > 0:
                found.append((-round(float(x @ y / np.sqrt((x @ x) * (y @ y))), 6), -len(both), b))
        want |= {(a, i + 1): (b, -s, -n) for i, (s, n, b) in enumerate(sorted(found)[:10])}
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == want and want


def test_next_row_of_a_key_with_most_rows(spark):
    from quarry.operators.relational import with_next
    rows = [(1 if i % 3 else i, i // 2, f"v{i}") for i in range(600)] + [(None, 5, "x"), (None, 4, "y")]
    df = spark.createDataFrame(rows, "k int, at int, v string").repartition(5)
    got = {(r["k"], r["at"], r["v"]): r["next"] and (r["next"]["k"], r["next"]["at"], r["next"]["v"]) for r in with_next(df, ["k"], ["at"]).collect()}
    want, order = {}, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    for row, after in zip(order, [*order[1:], None]):
        want[row] = after if after and after[0] == row[0] else None
    assert got == want


def test_pairs_of_items_meet_in_few_tasks_each(spark, monkeypatch):
    from quarry.operators import recommend
    rnd = random.Random(8)
    monkeypatch.setattr(recommend, "PART", 10)
    monkeypatch.setattr(recommend, "COMPARED", 5_000)
    own = {u: rnd.sample(range(40), 40 if u == 0 else rnd.randrange(1, 25)) for u in range(500)}
    rows = [(u, i, rnd.uniform(-2, 2)) for u, items in own.items() for i in items]
    df = spark.createDataFrame(rows, "u int, i int, deviation double").repartition(8)
    met = recommend._pairs(df, "u", "i").withColumn("task", F.spark_partition_id()).collect()
    value = {(u, i): d for u, i, d in rows}
    want = sorted((a, b, value[u, a], value[u, b]) for u, items in own.items() for a in items for b in items if a < b)
    assert sorted((r["left"], r["right"], r["x"], r["y"]) for r in met) == want
    pairs = {(r["task"], r["left"], r["right"]) for r in met}
    most = max(Counter(task for task, _, _ in pairs).values())
    assert most < 400 and len(pairs) < 3 * 780


def test_pairs_of_no_rows(spark):
    from quarry.operators import recommend
    assert recommend._pairs(spark.createDataFrame([], "u int, i int, deviation double"), "u", "i").count() == 0
