"""Graph analytics as DataFrame programs.

A graph is two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``,
a directed multigraph (parallel edges and self-loops allowed). One-pass
operators are single aggregations or joins. Iterative algorithms first
collapse parallel edges into weights, then run one join-and-aggregate per
round; the state is checkpointed to the session's checkpoint folder every
few rounds (every round for runs to convergence), so lineage and the work
redone after a lost executor stay a few rounds deep. Convergence checks
collect a single count per round, nothing larger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.colors import DESTINATION_COLOR, SOURCE_COLOR
from ..session import stored


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def every(round_no: int, interval: int, df: DataFrame, held: list[DataFrame]) -> DataFrame:
    """Checkpoint every ``interval`` rounds and cache in between.

    A lost executor then recomputes at most ``interval`` rounds from the last
    checkpoint, while short runs do not pay a write per round. ``held`` lists the
    cached rounds, which are released at the next checkpoint.
    """
    if interval <= 1 or (round_no + 1) % interval == 0:
        kept = checkpointed(df)
        while held:
            held.pop().unpersist()
        return kept
    held.append(df.persist())
    return held[-1]


def build_graph(df: DataFrame, src: str | Column, dst: str | Column,
                keep: Sequence[str] = (), vertices: DataFrame | None = None) -> Graph:
    """Edges from rows with both ends present (parallel edges kept).

    Vertices are given, or derived as the distinct ends of the edges.
    """
    s = F.col(src) if isinstance(src, str) else src
    d = F.col(dst) if isinstance(dst, str) else dst
    edges = df.select(s.alias("src"), d.alias("dst"), *keep) \
              .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if vertices is None:
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return Graph(vertices, edges)


def graph_size(g: Graph) -> DataFrame:
    """Vertex and edge counts in one row."""
    both = (g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
            .unionByName(g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))))
    return both.agg(F.sum("v").cast("bigint").alias("vertices"),
                    F.sum("e").cast("bigint").alias("edges"))


def edge_weights(g: Graph, where: str | Column | None = None) -> DataFrame:
    """Multiplicity per ordered (src, dst), optionally after an edge filter."""
    edges = g.edges if where is None else g.edges.where(where)
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("count"))


def frequent_routes(g: Graph, above: int = 5, colors: tuple[str, str] = (SOURCE_COLOR, DESTINATION_COLOR),
                    keep_count: bool = True) -> DataFrame:
    """Pairs with more than ``above`` edges, plus two constant colour columns."""
    out = edge_weights(g).where(F.col("count") > above).select(
        "src", "dst", "count", F.lit(colors[0]).alias("source_color"),
        F.lit(colors[1]).alias("destination_color"))
    return out if keep_count else out.drop("count")


def subgraph(g: Graph, edge_predicate: str | Column) -> Graph:
    """Keep the edges passing the predicate and every vertex."""
    pred = F.expr(edge_predicate) if isinstance(edge_predicate, str) else edge_predicate
    return Graph(g.vertices, g.edges.where(pred))


def triplets(g: Graph, src_key: str = "src", dst_key: str = "dst",
             vertex_key: str = "id", attrs: Sequence[str] = ()) -> DataFrame:
    """Each edge with both ends' vertex attributes; edges with an unknown end are dropped."""
    v = g.vertices.select(vertex_key, *attrs)
    s = v.select(*[F.col(c).alias(f"src_{c}") for c in [vertex_key, *attrs]])
    d = v.select(*[F.col(c).alias(f"dst_{c}") for c in [vertex_key, *attrs]])
    return (g.edges.join(s, g.edges[src_key] == s[f"src_{vertex_key}"], "inner")
                   .join(d, g.edges[dst_key] == d[f"dst_{vertex_key}"], "inner"))


def degree_centrality(g: Graph, zero_fill: bool = True) -> DataFrame:
    """In, out and total degree per vertex in one aggregation; a self-loop adds one to each."""
    ends = g.edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))).alias("e"))
    deg = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"),
        F.sum("e.o").cast("bigint").alias("out_degree"))
    if zero_fill:
        deg = g.vertices.select("id").join(deg, "id", "left").na.fill(0, ["in_degree", "out_degree"])
    return deg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def in_degrees(g: Graph) -> DataFrame:
    """Incoming edge count; vertices without any are absent."""
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(g: Graph) -> DataFrame:
    """Outgoing edge count; vertices without any are absent."""
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def busy_vertices(g: Graph, above: int = 100) -> DataFrame:
    """Vertices whose total degree is strictly above ``above``."""
    return degree_centrality(g, zero_fill=False).where(F.col("degree") > above).select("id", "degree")


def busy_edges(g: Graph, above: int = 100, keep: Sequence[str] = ()) -> DataFrame:
    """Edges touching a busy vertex, once per distinct busy end (column ``vertex``).

    An equi-join of each edge's distinct ends with the busy set.
    """
    busy = busy_vertices(g, above).select(F.col("id").alias("vertex"))
    ends = g.edges.select("src", "dst", *keep,
                          F.explode(F.array_distinct(F.array("src", "dst"))).alias("vertex"))
    return ends.join(busy, "vertex", "inner").select("vertex", "src", "dst", *keep)


# ---------------------------------------------------------------- iterative

def _weighted(g: Graph) -> DataFrame:
    return g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(g: Graph, reset: float = 0.15, max_iter: int = 10,
             checkpoint_interval: int = 5) -> DataFrame:
    """Fixed-round PageRank on the weighted multigraph, scaled to sum to the vertex count.

    r(v) = reset + (1 - reset) * sum_u r(u) w(u,v) / out(u), starting from 1.
    Vertices without out-edges pass nothing on.
    """
    w = _weighted(g)
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    # Per round the per-vertex ranks meet the edge shares; with AQE the rank
    # table (one row per vertex) is broadcast at run time when it is small, so
    # the edge shares are not shuffled again.
    share = checkpointed(w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    vertices = checkpointed(g.vertices.select("id"))
    ranks, held = vertices.withColumn("pagerank", F.lit(1.0)), []
    for i in range(max_iter):
        contrib = (share.join(ranks.withColumnRenamed("id", "src"), "src")
                        .groupBy(F.col("dst").alias("id"))
                        .agg(F.sum(F.col("pagerank") * F.col("p")).alias("c")))
        ranks = every(i, checkpoint_interval, vertices.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1 - reset) * F.coalesce("c", F.lit(0.0))).alias("pagerank")), held)
    totals = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("pagerank").alias("s")).first()
    if not totals["n"]:
        return ranks
    return ranks.select("id", (F.col("pagerank") * F.lit(totals["n"] / totals["s"])).alias("pagerank"))


def component_labels(links: DataFrame) -> DataFrame:
    """The component of every vertex of the undirected ``links(a, b)``: (id, component).

    Each round maps every vertex to its first neighbour (or itself) in hashed
    order and redraws the links between those, which keeps the components and
    about halves the vertices even along a chain; links inside one vertex go.
    A giant component shrinks like any other, so no row set is ever gathered
    under its label. The maps are then followed back from the last round.
    ``component`` is the smallest id. Vertices without a link are absent.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"),
                                                F.greatest("a", "b").alias("b")).distinct(), "links")
    maps = []
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id"))
        up = stored(ends.groupBy("a").agg(first.alias("f"))
                        .select(F.col("a").alias("id"), F.least("f", own)["id"].alias("up")), "map")
        maps.append(up)
        links = stored(links.join(up.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
                            .join(up.select(F.col("id").alias("b"), F.col("up").alias("y")), "b")
                            .where("x != y")
                            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                            .distinct(), "links")
    if not maps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = maps.pop()
    while maps:
        top = roots.select(F.col("id").alias("up"), F.col("up").alias("root"))
        roots = maps.pop().join(top, "up", "left").select("id", F.coalesce("root", "up").alias("up"))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("up").agg(F.min("id").alias("component"))
    return roots.join(smallest, "up").select("id", "component")


def connected_components(g: Graph) -> DataFrame:
    """Weakly connected components, labelled by their smallest vertex id."""
    found = component_labels(g.edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return g.vertices.select("id").join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _spread(marks: DataFrame, edges: DataFrame) -> DataFrame:
    """Carry the smallest ``mark`` of each vertex along ``edges(src, dst)`` as far as it goes."""
    while True:
        coming = edges.join(marks.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "mark")
        new = stored(marks.unionByName(coming).groupBy("id").agg(F.min("mark").alias("mark")), "marks")
        if new.exceptAll(marks).isEmpty():
            return new
        marks = new


def _contract_chains(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Replace every chain of vertices with one edge in and one out by an edge; None if there is none.

    Returns the edges left, (id, u, w) for the vertices of chains that led from u to w, and (id, root) for
    those of loops that nothing enters or leaves. Every round doubles the steps that a vertex has looked ahead.
    """
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                                          F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("e"))
    inner = stored(ends.groupBy("e.id").agg(F.sum("e.out").alias("out"), F.sum("e.in").alias("in"))
                       .where("out = 1 and in = 1").select("id"), "inner")
    count = inner.count()
    if not count:
        return None
    from_inner = edges.join(inner.withColumnRenamed("id", "src"), "src")
    onward = from_inner.join(inner.select(F.col("id").alias("dst"), F.lit(True).alias("more")), "dst", "left")
    # The farthest vertex seen ahead in the chain, whether the chain ends there, and the smallest id on the way.
    ahead = stored(onward.select(F.col("src").alias("id"), F.when(F.col("more"), F.col("dst")).otherwise(F.col("src")).alias("last"),
                                 F.col("more").isNull().alias("ends"), F.col("src").alias("least")), "ahead")
    steps = 1
    while steps < count and not ahead.where("not ends").isEmpty():
        jump = ahead.select(F.col("id").alias("last"), F.col("last").alias("next"), F.col("ends").alias("over"), F.col("least").alias("low"))
        moved = ahead.where("not ends").join(jump, "last").select("id", F.col("next").alias("last"), F.col("over").alias("ends"),
                                                                  F.least("least", "low").alias("least"))
        ahead = stored(ahead.where("ends").unionByName(moved), "ahead")
        steps *= 2
    chains = ahead.where("ends").select("id", "last")
    heads = (edges.join(inner.withColumnRenamed("id", "src"), "src", "left_anti")
                  .join(chains.withColumnRenamed("id", "dst"), "dst").select("last", F.col("src").alias("u")))
    tails = edges.select(F.col("src").alias("last"), F.col("dst").alias("w"))
    bridges = stored(heads.join(tails, "last"), "bridges")
    rest = (edges.join(inner.withColumnRenamed("id", "src"), "src", "left_anti")
                 .join(inner.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst"))
    new = bridges.where("u != w").select(F.col("u").alias("src"), F.col("w").alias("dst"))
    return (stored(rest.unionByName(new).distinct(), "edges"), chains.join(bridges, "last").select("id", "u", "w"),
            ahead.where("not ends").select("id", F.col("least").alias("root")))


def strong_components(g: Graph) -> DataFrame:
    """Strongly connected components, each labelled by its smallest vertex id.

    Chains are first replaced by single edges, and vertices without an in- or out-edge, which are
    components of their own, are trimmed, until neither is left. Then every vertex is coloured with the
    first one, in hashed order, that reaches it. Those that reach their colour's vertex
    within the colour are its component; they leave the graph, and only edges
    inside a colour are carried into the next pass. At last the vertices of a chain join the
    component of its two ends if both have the same.
    """
    edges = stored(g.edges.where("src != dst").select("src", "dst").distinct(), "edges")
    parts, contracted = [], []
    while True:
        size, before = edges.count(), -1
        while size != before:
            found = _contract_chains(edges)
            if found:
                edges, chains, loops = found
                contracted.append(chains)
                parts.append(loops)
            both = edges.select(F.col("src").alias("id")).intersect(edges.select(F.col("dst").alias("id")))
            edges = stored(edges.join(both.withColumnRenamed("id", "src"), "src", "left_semi")
                                .join(both.withColumnRenamed("id", "dst"), "dst", "left_semi")
                                .select("src", "dst"), "edges")
            size, before = edges.count(), size
        if not size:
            break
        own = F.struct(F.xxhash64("id").alias("h"), F.col("id").alias("root"))
        colors = _spread(edges.select(F.col("src").alias("id")).distinct().withColumn("mark", own), edges)
        inside = stored(edges.join(colors.withColumnsRenamed({"id": "src", "mark": "a"}), "src")
                             .join(colors.withColumnsRenamed({"id": "dst", "mark": "b"}), "dst")
                             .where("a = b").select("src", "dst"), "edges")
        found = _spread(colors.where("mark.root = id"), inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        parts.append(found.select("id", F.col("mark.root").alias("root")))
        gone = found.select("id")
        edges = stored(inside.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
                             .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti")
                             .select("src", "dst"), "edges")
    if not parts:
        return g.vertices.select("id", F.col("id").alias("component"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = stored(found, "found")
    # Ends of a chain may lie in chains that were replaced later, so those are settled first.
    for chains in reversed(contracted):
        ends = [found.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")) for end in ("u", "w")]
        roots = [F.coalesce(f"{end}_root", end) for end in ("u", "w")]
        joined = chains.join(ends[0], "u", "left").join(ends[1], "w", "left").where(roots[0] == roots[1])
        found = stored(found.unionByName(joined.select("id", roots[0].alias("root"))), "found")
    # A vertex may lead its own component only through chains, and is then not listed itself.
    found = found.unionByName(found.select(F.col("root").alias("id"), "root")).distinct()
    named = found.join(found.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")
    return g.vertices.select("id").join(named, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def label_propagation(g: Graph, max_iter: int = 5, checkpoint_interval: int = 5) -> DataFrame:
    """Synchronous label propagation: each vertex takes its neighbours' commonest label.

    Every edge sends its source's label to its target and its target's label
    to its source (so parallel edges count several times and a self-loop
    votes twice for its vertex). Ties go to the smallest label. Vertices
    without neighbours keep their own label.
    """
    w = checkpointed(_weighted(g).select("src", "dst", F.col("w").cast("bigint").alias("w")))
    labels, held = checkpointed(g.vertices.select("id", F.col("id").alias("label"))), []
    for i in range(max_iter):
        to_dst = w.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label", "w")
        to_src = w.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "label", "w")
        votes = to_dst.unionByName(to_src).groupBy("id", "label").agg(F.sum("w").alias("votes"))
        best = votes.groupBy("id").agg(
            F.min(F.struct((-F.col("votes")).alias("nv"), F.col("label"))).alias("b"))
        labels = every(i, checkpoint_interval, labels.join(best, "id", "left").select(
            "id", F.coalesce(F.col("b.label"), F.col("label")).alias("label")), held)
    return labels


def shortest_paths(g: Graph, start: Column | str, goal: Column | str, max_length: int = 2) -> DataFrame:
    """All shortest directed paths from any vertex that fits ``start`` to any that fits ``goal``.

    ``start`` and ``goal`` are conditions on the columns of the vertices. Only paths of the least number of
    legs, up to ``max_length``, are returned: path (ids in order) and length. Each layer keeps its vertices
    and the edges that first reached them; paths are put together at the end, from the goals back.
    """
    ids = g.vertices.schema["id"].dataType.simpleString()
    goals = stored(g.vertices.where(goal).select("id").distinct(), "goals")
    reached = stored(g.vertices.where(start).select("id").distinct(), "layer")
    links = g.edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    seen, steps = reached, []
    while True:
        hits = stored(reached.join(goals, "id", "left_semi"), "hits")
        if not hits.isEmpty():
            break
        if len(steps) == max_length or reached.isEmpty():
            return g.edges.sparkSession.createDataFrame([], f"path array<{ids}>, length int")
        step = stored(links.join(reached.withColumnRenamed("id", "src"), "src", "left_semi")
                           .join(seen.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst").distinct(), "step")
        steps.append(step)
        reached = step.select(F.col("dst").alias("id")).distinct()
        seen = seen.unionByName(reached)
    paths = hits.select(F.array("id").alias("path"), F.col("id").alias("first"))
    for step in reversed(steps):
        back = step.withColumnRenamed("dst", "first")
        paths = paths.join(back, "first").select(F.concat(F.array("src"), "path").alias("path"), F.col("src").alias("first"))
    return paths.select("path", F.lit(len(steps)).alias("length"))


def bfs(g: Graph, source: str, target: str, max_length: int = 2) -> DataFrame:
    """All shortest directed paths from ``source`` to ``target`` of at most ``max_length`` legs."""
    return shortest_paths(g, F.col("id") == source, F.col("id") == target, max_length)
