"""Graph operators against brute-force answers on small graphs the tests build."""

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as gr

# A small acyclic social graph (names made up for the test): 6 people, 7 edges.
PEOPLE_EDGES = [("Alice", "Jacob"), ("Alice", "Roy"), ("Alice", "Emily"), ("Ryan", "Alice"),
                ("Sheldon", "Alice"), ("Emily", "Jacob"), ("Jacob", "Roy")]


def _graph(spark, edges, extra_vertices=()):
    df = spark.createDataFrame(edges, "src string, dst string")
    g = gr.build_graph(df, "src", "dst")
    if extra_vertices:
        more = spark.createDataFrame([(v,) for v in extra_vertices], "id string")
        g = gr.Graph(g.vertices.unionByName(more).distinct(), g.edges)
    return g


def _random_edges(seed, n=14, m=30):
    rnd = random.Random(seed)
    names = [f"v{i:02d}" for i in range(n)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(m)]
    edges += [edges[0], edges[1]]          # parallel edges
    edges += [("v00", "v00")]              # a self-loop
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c3", "d1"), ("d1", "d2"), ("d2", "d1")]
    return edges


def _vertices(edges, extra=()):
    return sorted({v for e in edges for v in e} | set(extra))


def brute_wcc(edges, extra=()):
    parent = {v: v for v in _vertices(edges, extra)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def brute_scc(edges, extra=()):
    vs = _vertices(edges, extra)
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)

    def reach(s):
        seen, todo = {s}, [s]
        while todo:
            for w in out[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        return seen
    r = {v: reach(v) for v in vs}
    return {v: min(u for u in vs if u in r[v] and v in r[u]) for v in vs}


def brute_pagerank(edges, rounds=10, reset=0.15):
    vs = _vertices(edges)
    w = defaultdict(float)
    out = defaultdict(float)
    for a, b in edges:
        w[(a, b)] += 1
        out[a] += 1
    r = {v: 1.0 for v in vs}
    for _ in range(rounds):
        c = defaultdict(float)
        for (a, b), k in w.items():
            c[b] += r[a] * k / out[a]
        r = {v: reset + (1 - reset) * c[v] for v in vs}
    s = sum(r.values())
    return {v: x * len(vs) / s for v, x in r.items()}


def brute_lpa(edges, rounds=5, extra=()):
    vs = _vertices(edges, extra)
    label = {v: v for v in vs}
    for _ in range(rounds):
        votes = defaultdict(lambda: defaultdict(int))
        for a, b in edges:
            votes[b][label[a]] += 1
            votes[a][label[b]] += 1
        label = {v: (min(votes[v].items(), key=lambda kv: (-kv[1], kv[0]))[0] if votes[v] else label[v])
                 for v in vs}
    return label


def brute_bfs(edges, s, t, max_len):
    if s == t:
        return {(s,)}
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    paths = {(s,)}
    for _ in range(max_len):
        paths = {p + (w,) for p in paths for w in out[p[-1]]}
        hits = {p for p in paths if p[-1] == t}
        if hits:
            return hits
    return set()


def test_people_graph_degrees_and_components(spark):
    g = _graph(spark, PEOPLE_EDGES)
    ins = {r["id"]: r["in_degree"] for r in gr.in_degrees(g).collect()}
    outs = {r["id"]: r["out_degree"] for r in gr.out_degrees(g).collect()}
    assert ins == {"Alice": 2, "Jacob": 2, "Roy": 2, "Emily": 1}
    assert outs == {"Alice": 3, "Emily": 1, "Jacob": 1, "Ryan": 1, "Sheldon": 1}
    wcc = gr.connected_components(g).collect()
    assert len({r["component"] for r in wcc}) == 1
    scc = gr.strong_components(g).collect()
    assert len({r["component"] for r in scc}) == 6
    paths = {tuple(r["path"]) for r in gr.bfs(g, "Alice", "Roy", 2).collect()}
    assert paths == {("Alice", "Roy")}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, seed):
    edges = _random_edges(seed)
    g = _graph(spark, edges, extra_vertices=["lonely"])
    got = {r["id"]: r["component"] for r in gr.connected_components(g).collect()}
    assert got == brute_wcc(edges, ["lonely"])
    got = {r["id"]: r["component"] for r in gr.strong_components(g).collect()}
    assert got == brute_scc(edges, ["lonely"])


def test_long_chain_components(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("n040", "n000")]
    g = _graph(spark, edges)
    got = {r["id"]: r["component"] for r in gr.connected_components(g).collect()}
    assert set(got.values()) == {"n000"}
    got = {r["id"]: r["component"] for r in gr.strong_components(g).collect()}
    assert set(got.values()) == {"n000"}


@pytest.mark.parametrize("seed", [3, 4])
def test_pagerank_and_label_propagation_match_brute_force(spark, seed):
    edges = _random_edges(seed)
    g = _graph(spark, edges)
    got = {r["id"]: r["pagerank"] for r in gr.pagerank(g).collect()}
    want = brute_pagerank(edges)
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) < 1e-9 for v in want)
    assert abs(sum(got.values()) - len(want)) < 1e-9
    got = {r["id"]: r["label"] for r in gr.label_propagation(g, 5).collect()}
    assert got == brute_lpa(edges)


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_bfs_matches_brute_force(spark, seed):
    edges = _random_edges(seed)
    g = _graph(spark, edges)
    vs = _vertices(edges)
    rnd = random.Random(seed)
    for _ in range(3):
        s, t = rnd.choice(vs), rnd.choice(vs)
        got = {tuple(r["path"]) for r in gr.bfs(g, s, t, 2).collect()}
        assert got == brute_bfs(edges, s, t, 2), (s, t)


def test_degrees_self_loop_counts_once_each_way(spark):
    g = _graph(spark, [("a", "a"), ("a", "b"), ("a", "b")])
    rows = {r["id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in gr.degree_centrality(g).collect()}
    assert rows == {"a": (1, 3, 4), "b": (2, 0, 2)}


def test_busy_edges_once_per_busy_end(spark):
    g = _graph(spark, [("a", "b"), ("a", "a"), ("b", "c"), ("a", "b")])
    rows = sorted((r["vertex"], r["src"], r["dst"]) for r in gr.busy_edges(g, above=2).collect())
    # a: degree 5, b: degree 3, c: degree 1
    assert rows == [("a", "a", "a"), ("a", "a", "b"), ("a", "a", "b"),
                    ("b", "a", "b"), ("b", "a", "b"), ("b", "b", "c")]


def test_busy_edges_plan_has_no_cartesian_product(spark):
    g = _graph(spark, PEOPLE_EDGES)
    plan = gr.busy_edges(g, above=1)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_station_components_match_union_find(spark, sf0001):
    from quarry.plans import trips
    edges = [(r["src"], r["dst"]) for r in trips.station_graph(spark, sf0001).edges.collect()]
    got = {r["station"]: r["component"] for r in trips.station_components(spark, sf0001).collect()}
    assert got == brute_wcc(edges)


def test_airport_components_match_union_find(spark, sf0001):
    from quarry.plans import routes
    edges = [(r["src"], r["dst"]) for r in routes.route_graph(spark, sf0001).edges.collect()]
    got = {r["id"]: r["component"] for r in routes.airport_components(spark, sf0001).collect()}
    assert got == brute_wcc(edges)
    got = {r["id"]: r["component"] for r in routes.airport_strong_components(spark, sf0001).collect()}
    assert got == brute_scc(edges)


def test_strong_components_of_a_chain_with_loops(spark):
    # Two-vertex loops joined in a row, and a tail that belongs to none.
    edges = [(2 * i, 2 * i + 1) for i in range(6)] + [(2 * i + 1, 2 * i) for i in range(6)]
    edges += [(2 * i + 1, 2 * i + 2) for i in range(20)]
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r["id"]: r["component"] for r in gr.strong_components(gr.build_graph(df, "src", "dst")).collect()}
    assert got == {v: (v // 2 * 2 if v < 12 else v) for v in {v for e in edges for v in e}}


def test_strong_components_of_long_loops_and_chains(spark):
    # A loop of 100,000 vertices, and one whose vertex 200,000 also leads into a chain back and a chain out.
    n = 100_000
    ring = spark.range(n).selectExpr("id as src", f"(id + 1) % {n} as dst")
    odd = spark.range(200_000, 200_900).selectExpr("id as src", "id + 1 as dst")
    more = spark.createDataFrame([(200_500, 200_000), (200_700, 200_600), (200_300, 200_301)], "src long, dst long")
    g = gr.build_graph(ring.union(odd).union(more), "src", "dst")
    got = gr.strong_components(g).groupBy("component").count().collect()
    sizes = {r["component"]: r["count"] for r in got}
    assert sizes == {0: n, 200_000: 501, 200_600: 101} | {200_000 + i: 1 for i in [*range(501, 600), *range(701, 901)]}


@pytest.mark.parametrize("seed", [8, 9])
def test_strong_components_of_sparse_graphs(spark, seed):
    rnd = random.Random(seed)
    edges = [(f"v{rnd.randrange(40):02d}", f"v{rnd.randrange(40):02d}") for _ in range(48)]
    got = {r["id"]: r["component"] for r in gr.strong_components(_graph(spark, edges)).collect()}
    assert got == brute_scc(edges)


@pytest.mark.parametrize("seed", [5, 6])
def test_shortest_paths_between_sets_match_brute_force(spark, seed):
    edges = _random_edges(seed)
    vs, rnd = _vertices(edges), random.Random(seed)
    for size in (1, 3):
        starts, goals = rnd.sample(vs, size), rnd.sample(vs, size)
        found = {p for s in starts for t in goals for p in brute_bfs(edges, s, t, 4)}
        want = {p for p in found if len(p) == min(map(len, found))}
        got = gr.shortest_paths(_graph(spark, edges), F.col("id").isin(starts), "id in ('%s')" % "','".join(goals), 4).collect()
        assert {tuple(r["path"]) for r in got} == want and len(got) == len(want)
        assert all(r["length"] == len(r["path"]) - 1 for r in got)
