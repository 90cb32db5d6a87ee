"""DuckDB statements stating what the trip jobs return, over a view ``trips``."""

_EDGES = """
WITH edges AS (
  SELECT lower(trim(from_station_name)) AS src, lower(trim(to_station_name)) AS dst, trip_id
  FROM trips WHERE from_station_name IS NOT NULL AND to_station_name IS NOT NULL),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
deg AS (
  SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
  FROM vertices v
  LEFT JOIN (SELECT dst AS id, count(*) AS n FROM edges GROUP BY 1) i ON i.id = v.id
  LEFT JOIN (SELECT src AS id, count(*) AS n FROM edges GROUP BY 1) o ON o.id = v.id)
"""

HOURLY_TRIP_USAGE_SQL = """
SELECT CAST(hour(start_time) AS INT) AS hour, CAST(count(*) AS BIGINT) AS n FROM trips GROUP BY 1
"""

WEEKDAY_TRIP_USAGE_SQL = """
SELECT CAST(dayofweek(start_time) + 1 AS INT) AS weekday, CAST(count(*) AS BIGINT) AS n
FROM trips GROUP BY 1
"""

_DISTINCT_TRIPS = """
WITH t AS (SELECT DISTINCT trip_id, from_station_name, to_station_name, distance FROM trips
           WHERE distance IS NOT NULL)
"""

LONGEST_TRIPS_SQL = _DISTINCT_TRIPS + """
SELECT CAST(row_number() OVER (ORDER BY distance DESC, trip_id) AS INT) AS rank, trip_id,
       from_station_name, to_station_name, distance
FROM t ORDER BY distance DESC, trip_id LIMIT 10
"""

SHORTEST_TRIPS_SQL = _DISTINCT_TRIPS + """
SELECT CAST(row_number() OVER (ORDER BY distance, trip_id) AS INT) AS rank, trip_id,
       from_station_name, to_station_name, distance
FROM t ORDER BY distance, trip_id LIMIT 10
"""

STATION_GRAPH_SIZE_SQL = _EDGES + """
SELECT CAST((SELECT count(*) FROM vertices) AS BIGINT) AS vertices,
       CAST((SELECT count(*) FROM edges) AS BIGINT) AS edges
"""

STATION_DEGREES_SQL = _EDGES + """
SELECT id AS station, CAST(in_degree AS BIGINT) AS in_degree, CAST(out_degree AS BIGINT) AS out_degree,
       CAST(in_degree + out_degree AS BIGINT) AS degree FROM deg
"""

BUSY_STATIONS_SQL = _EDGES + """
SELECT id AS station, CAST(in_degree + out_degree AS BIGINT) AS degree FROM deg
WHERE in_degree + out_degree > 100
"""

BUSY_STATION_TRIPS_SQL = _EDGES + """,
busy AS (SELECT id FROM deg WHERE in_degree + out_degree > 100)
SELECT e.src AS vertex, e.src, e.dst, e.trip_id FROM edges e JOIN busy b ON b.id = e.src
UNION ALL
SELECT e.dst AS vertex, e.src, e.dst, e.trip_id FROM edges e JOIN busy b ON b.id = e.dst
WHERE e.dst <> e.src
"""

RETURN_TRIP_PAIRS_SQL = _EDGES + """,
c AS (SELECT src AS a, dst AS b, count(*) AS n FROM edges GROUP BY 1, 2)
SELECT x.a, x.b, CAST(x.n AS BIGINT) AS n_ab, CAST(y.n AS BIGINT) AS n_ba,
       CAST(x.n * y.n AS BIGINT) AS pairs
FROM c x JOIN c y ON x.a = y.b AND x.b = y.a
"""

FREQUENT_STATION_ROUTES_SQL = _EDGES + """
SELECT src, dst, CAST(count(*) AS BIGINT) AS count, '#3358FF' AS source_color,
       '#FF3F33' AS destination_color
FROM edges GROUP BY src, dst HAVING count(*) > 5
"""

STATION_COLORS_SQL = _EDGES + """
SELECT id AS station, '#' || substr(md5(id), 1, 6) AS color FROM vertices
"""


def _station_pagerank_sql(rounds: int = 10, reset: float = 0.15) -> str:
    steps = [_EDGES + """,
w AS (SELECT src, dst, count(*)::DOUBLE AS w FROM edges GROUP BY 1, 2),
o AS (SELECT src, sum(w) AS out FROM w GROUP BY 1),
p AS (SELECT w.src, w.dst, w.w / o.out AS p FROM w JOIN o USING (src)),
r0 AS (SELECT id, 1.0::DOUBLE AS pr FROM vertices)"""]
    for i in range(1, rounds + 1):
        steps.append(f""",
r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(c.s, 0) AS pr FROM vertices v
        LEFT JOIN (SELECT p.dst AS id, sum(r.pr * p.p) AS s FROM p JOIN r{i - 1} r ON r.id = p.src
                   GROUP BY 1) c ON c.id = v.id)""")
    steps.append(f"""
SELECT id AS station, pr * (SELECT count(*) FROM r{rounds}) / (SELECT sum(pr) FROM r{rounds}) AS pagerank
FROM r{rounds}
""")
    return "".join(steps)


STATION_PAGERANK_SQL = _station_pagerank_sql()

BIKE_REBALANCING_SQL = """
WITH moves AS (
  SELECT to_station_id AS off, lead(from_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS onto
  FROM (SELECT DISTINCT trip_id, bike_id, start_time, from_station_id, to_station_id FROM trips)),
ends AS (SELECT off AS station_id, 1 AS taken, 0 AS brought FROM moves WHERE off <> onto
         UNION ALL SELECT onto, 0, 1 FROM moves WHERE off <> onto)
SELECT station_id, CAST(sum(taken) AS BIGINT) AS taken, CAST(sum(brought) AS BIGINT) AS brought,
       CAST(sum(brought) - sum(taken) AS BIGINT) AS net
FROM ends GROUP BY 1
"""

FLEET_PEAK_USE_SQL = """
WITH counted AS (SELECT DISTINCT trip_id, start_time, stop_time FROM trips WHERE stop_time > start_time),
days AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS trips FROM counted GROUP BY 1),
changes AS (SELECT start_time AS moment, 1 AS n FROM counted UNION ALL SELECT stop_time, -1 FROM counted
            UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM days),
moments AS (SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS peak FROM changes GROUP BY moment),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY peak DESC, moment) AS r FROM moments)
SELECT day, CAST(trips AS BIGINT) AS trips, CAST(peak AS BIGINT) AS peak, moment AS peak_at
FROM days JOIN ranked ON CAST(moment AS DATE) = day AND r = 1
"""
