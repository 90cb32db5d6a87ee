"""Jobs over the airline route graph: sizes, degrees, ranks, components and paths.

The route graph has one directed edge per routes row with both airport codes
present, parallel edges, repeats and self-loops kept; its vertices are the
distinct codes at either end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as gr
from ..operators.relational import top_k
from ..session import job_path
from ..sources import read_csv_back, read_table, write_csv


def routes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def route_graph(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> gr.Graph:
    return gr.build_graph(routes_table(spark, data_dir), "source_airport", "destination_airport",
                          keep=keep)


def _export(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as CSV with a header (overwriting) and return it as read back."""
    path = write_csv(df, job_path(spark, data_dir, name))
    return read_csv_back(spark, path, df.schema)


def route_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the route graph."""
    return gr.graph_size(route_graph(spark, data_dir))


def frequent_routes_export(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Airport pairs with more than ``threshold`` routes, with dashboard colours, as CSV."""
    routes = gr.frequent_routes(route_graph(spark, data_dir), threshold)
    return _export(spark, data_dir, routes, "frequent_routes_csv")


def airport_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every airport, exported as CSV."""
    deg = gr.degree_centrality(route_graph(spark, data_dir)).select("id", "in_degree", "out_degree", "degree")
    return _export(spark, data_dir, deg, "airport_degrees_csv")


def airport_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming route count per airport that has any."""
    return gr.in_degrees(route_graph(spark, data_dir))


def airport_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing route count per airport that has any."""
    return gr.out_degrees(route_graph(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10,
                     reset: float = 0.15) -> DataFrame:
    """Ten-round PageRank of every airport (ranks sum to the airport count), as CSV."""
    ranks = gr.pagerank(route_graph(spark, data_dir), reset=reset, max_iter=rounds)
    return _export(spark, data_dir, ranks, "airport_pagerank_csv")


def airport_communities(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Airport communities from five rounds of label propagation, as CSV."""
    labels = gr.label_propagation(route_graph(spark, data_dir), rounds)
    return _export(spark, data_dir, labels, "airport_communities_csv")


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, labelled by their smallest airport code."""
    return gr.connected_components(route_graph(spark, data_dir))


def airport_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components, labelled by their smallest airport code."""
    return gr.strong_components(route_graph(spark, data_dir))


def _top_two_by_degree(g: gr.Graph) -> tuple[str, str] | None:
    top = gr.degree_centrality(g, zero_fill=False).orderBy(F.col("degree").desc(), F.col("id").asc()) \
            .limit(2).collect()
    if not top:
        return None
    return top[0]["id"], top[-1]["id"]


def route_bfs(spark: SparkSession, data_dir: str, source: str | None = None,
              target: str | None = None, max_length: int = 2) -> DataFrame:
    """All shortest directed paths of at most two legs between two airports.

    By default from the airport with the highest degree to the second highest.
    """
    g = route_graph(spark, data_dir)
    if source is None or target is None:
        pair = _top_two_by_degree(g)
        if pair is None:
            return spark.createDataFrame([], "path array<string>, length int")
        source = source or pair[0]
        target = target or pair[1]
    return gr.bfs(g, source, target, max_length)


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route with the id, IATA code, city and country of both its airports."""
    routes = routes_table(spark, data_dir)
    airports = read_table(spark, data_dir, "airports")
    g = gr.build_graph(routes, "source_airport_id", "destination_airport_id", keep=("airline",),
                       vertices=airports.select(F.col("airport_id").alias("id"), "iata", "city",
                                                "country"))
    t = gr.triplets(g, attrs=("iata", "city", "country"))
    return t.select("airline", F.col("src_id"), "src_iata", "src_city", "src_country",
                    F.col("dst_id"), "dst_iata", "dst_city", "dst_country")


DIRECT_OWN_ROUTES = "stops = 0 AND codeshare IS NULL"


def route_edge_weights(spark: SparkSession, data_dir: str,
                       predicate: str = DIRECT_OWN_ROUTES) -> DataFrame:
    """Edge multiplicity per airport pair in a filtered subgraph that keeps every vertex.

    The subgraph's vertex list (all vertices of the full graph) is written
    beside the result.
    """
    g = route_graph(spark, data_dir, keep=("stops", "codeshare"))
    sub = gr.subgraph(g, predicate)
    sub.vertices.write.mode("overwrite").parquet(job_path(spark, data_dir, "route_subgraph_vertices"))
    return gr.edge_weights(sub)


def airport_pagerank_top(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` airports with the highest PageRank, ties by code, ranked for a dashboard tile."""
    ranks = gr.pagerank(route_graph(spark, data_dir))
    return top_k(ranks, "pagerank", n, largest=True, tiebreak=["id"]) \
        .select("rank", "id", "pagerank")


def airport_network_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, degrees, PageRank, community and component of every airport with a route, as CSV for the route dashboard."""
    g = route_graph(spark, data_dir)
    g = gr.Graph(gr.checkpointed(g.vertices), gr.checkpointed(g.edges))
    labels = gr.label_propagation(g, 5).withColumnRenamed("label", "community")
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    place = ["name", "city", "country", "latitude", "longitude"]
    places = (read_table(spark, data_dir, "airports").groupBy(F.coalesce("iata", "icao").alias("id"))
              .agg(F.min_by(F.struct(*place), "airport_id").alias("place")).select("id", "place.*"))
    table = (gr.degree_centrality(g).join(places, "id", "left").join(gr.pagerank(g), "id")
               .join(labels.join(sizes, "community"), "id").join(gr.connected_components(g), "id"))
    return _export(spark, data_dir, table.select("id", *place, "in_degree", "out_degree", "pagerank", "community", "community_size",
                                                 "component"), "airport_dashboard_csv")
