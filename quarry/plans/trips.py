"""Jobs over bike-share trips: usage by time, extreme trips and the station graph.

The station graph has one directed edge per trip with both station names
present, from start to end station; a station is its name trimmed and
lower-cased, so case and padding do not split a station in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import node_color
from ..operators import aggregates as agg
from ..operators import graph as gr
from ..operators import joins
from ..operators.relational import top_k, with_next
from ..session import job_path
from ..sources import read_csv_back, read_table, write_csv

BUSY_THRESHOLD = 100


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def station_key(col: str) -> F.Column:
    return F.lower(F.trim(F.col(col)))


def station_graph(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> gr.Graph:
    return gr.build_graph(trips_table(spark, data_dir), station_key("from_station_name"),
                          station_key("to_station_name"), keep=keep)


def _export(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    path = write_csv(df, job_path(spark, data_dir, name))
    return read_csv_back(spark, path, df.schema)


def hourly_trip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting in each hour of the day (UTC), repeats included."""
    return agg.usage_by_hour(trips_table(spark, data_dir), "start_time") \
              .select(F.col("hour").cast("int"), "n")


def weekday_trip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting on each weekday (1 = Sunday), repeats included."""
    return agg.usage_by_weekday(trips_table(spark, data_dir), "start_time") \
              .select(F.col("weekday").cast("int"), "n")


def _extreme_trips(spark: SparkSession, data_dir: str, k: int, largest: bool) -> DataFrame:
    cols = ["trip_id", "from_station_name", "to_station_name", "distance"]
    trips = trips_table(spark, data_dir).select(*cols).where(F.col("distance").isNotNull())
    # The k trips are at the k most extreme distances, so only trips at these are shuffled.
    order = F.col("distance").desc() if largest else F.col("distance").asc()
    ends = trips.select("distance").distinct().orderBy(order).limit(k)
    # Rows sharing a trip_id are copies, so one row per trip_id is the trip itself.
    rows = trips.join(ends, "distance", "left_semi").dropDuplicates(["trip_id"])
    return top_k(rows, "distance", k, largest=largest, tiebreak=["trip_id"]).select("rank", *cols)


def longest_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` trips with the greatest distance, ties by trip id, ranked."""
    return _extreme_trips(spark, data_dir, k, largest=True)


def shortest_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` trips with the smallest distance, ties by trip id, ranked."""
    return _extreme_trips(spark, data_dir, k, largest=False)


def station_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts of the station graph."""
    return gr.graph_size(station_graph(spark, data_dir))


def station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every station, zero-filled, exported as CSV."""
    deg = gr.degree_centrality(station_graph(spark, data_dir)).select(
        F.col("id").alias("station"), "in_degree", "out_degree", "degree")
    return _export(spark, data_dir, deg, "station_degrees_csv")


def busy_stations(spark: SparkSession, data_dir: str, threshold: int = BUSY_THRESHOLD) -> DataFrame:
    """Stations whose starts plus ends exceed ``threshold``."""
    return gr.busy_vertices(station_graph(spark, data_dir), threshold) \
             .select(F.col("id").alias("station"), "degree")


def busy_station_trips(spark: SparkSession, data_dir: str,
                       threshold: int = BUSY_THRESHOLD) -> DataFrame:
    """Trips touching a busy station, once per distinct busy station they touch."""
    return gr.busy_edges(station_graph(spark, data_dir, keep=("trip_id",)), threshold,
                         keep=("trip_id",))


def return_trip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station pairs travelled both ways, with edge counts and matched trip pairs."""
    return joins.reciprocal_join(station_graph(spark, data_dir).edges) \
                .select("a", "b", "n_ab", "n_ba", "pairs")


def frequent_station_routes(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Station routes taken more than ``threshold`` times, with colours, exported as CSV."""
    routes = gr.frequent_routes(station_graph(spark, data_dir), threshold)
    return _export(spark, data_dir, routes, "frequent_station_routes_csv")


def station_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable chart colour per station, from the MD5 of its name."""
    return station_graph(spark, data_dir).vertices.select(
        F.col("id").alias("station"), node_color("id").alias("color"))


def station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the station graph, labelled by their smallest station."""
    return gr.connected_components(station_graph(spark, data_dir)) \
             .select(F.col("id").alias("station"), "component")


def station_pagerank(spark: SparkSession, data_dir: str, rounds: int = 10,
                     reset: float = 0.15) -> DataFrame:
    """PageRank of every station in the trip graph (ranks sum to the station count)."""
    return gr.pagerank(station_graph(spark, data_dir), reset=reset, max_iter=rounds) \
             .select(F.col("id").alias("station"), "pagerank")


def bike_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes moved between trips, off (taken) and onto (brought) each station, to plan the vans that do it.

    A bike was moved if its next trip starts at another station than the last one ended at.
    """
    trips = trips_table(spark, data_dir).select("bike_id", "start_time", "trip_id", "from_station_id", "to_station_id").distinct()
    moves = with_next(trips, ["bike_id"], ["start_time", "trip_id"]).where(
        F.col("to_station_id") != F.col("next.from_station_id"))
    ends = F.array(F.struct(F.col("to_station_id").alias("station_id"), F.lit(1).alias("taken"), F.lit(0).alias("brought")),
                   F.struct(F.col("next.from_station_id").alias("station_id"), F.lit(0).alias("taken"), F.lit(1).alias("brought")))
    return moves.select(F.explode(ends).alias("end")).groupBy("end.station_id").agg(
        F.sum("end.taken").alias("taken"), F.sum("end.brought").alias("brought")).withColumn("net", F.col("brought") - F.col("taken"))


def fleet_peak_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips under way at once and the first moment of that, to size the fleet.

    Starts and ends are counted per moment and added up within each hour; an hour begins
    with the sum of all before it (one row per hour), so days of any size are split.
    """
    trips = trips_table(spark, data_dir).where(F.col("stop_time") > F.col("start_time")).select("trip_id", "start_time", "stop_time").distinct()
    starts = trips.groupBy(F.to_date("start_time").alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    changes = trips.select(F.explode(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
                                             F.struct(F.col("stop_time").alias("at"), F.lit(-1).alias("change")))).alias("e")).select("e.*")
    midnights = starts.select(F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("change"))
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.date_trunc("hour", "at"))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("sum"))
    before = hours.select("hour", (F.sum("sum").over(Window.orderBy("hour")) - F.col("sum")).alias("before"))
    under_way = F.col("before") + F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    peaks = (moments.join(before, "hour").select(F.to_date("at").alias("day"), "at", under_way.alias("peak"))
                    .groupBy("day").agg(F.min(F.struct((-F.col("peak")).alias("less"), "at")).alias("most")))
    return starts.join(peaks, "day").select("day", "trips", (-F.col("most.less")).alias("peak"), F.col("most.at").alias("peak_at"))
