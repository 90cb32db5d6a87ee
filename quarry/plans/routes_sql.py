"""DuckDB statements stating what the route-graph jobs return, over views ``routes`` and ``airports``."""

_EDGES = """
WITH edges AS (
  SELECT source_airport AS src, destination_airport AS dst, stops, codeshare FROM routes
  WHERE source_airport IS NOT NULL AND destination_airport IS NOT NULL),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
"""

ROUTE_GRAPH_SIZE_SQL = _EDGES + """
SELECT CAST((SELECT count(*) FROM vertices) AS BIGINT) AS vertices,
       CAST((SELECT count(*) FROM edges) AS BIGINT) AS edges
"""

FREQUENT_ROUTES_EXPORT_SQL = _EDGES + """
SELECT src, dst, CAST(count(*) AS BIGINT) AS count, '#3358FF' AS source_color,
       '#FF3F33' AS destination_color
FROM edges GROUP BY src, dst HAVING count(*) > 5
"""

AIRPORT_DEGREE_CENTRALITY_SQL = _EDGES + """
SELECT v.id, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(i.n, 0) + coalesce(o.n, 0) AS BIGINT) AS degree
FROM vertices v
LEFT JOIN (SELECT dst AS id, count(*) AS n FROM edges GROUP BY 1) i ON i.id = v.id
LEFT JOIN (SELECT src AS id, count(*) AS n FROM edges GROUP BY 1) o ON o.id = v.id
"""

AIRPORT_IN_DEGREES_SQL = _EDGES + """
SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_degree FROM edges GROUP BY 1
"""

AIRPORT_OUT_DEGREES_SQL = _EDGES + """
SELECT src AS id, CAST(count(*) AS BIGINT) AS out_degree FROM edges GROUP BY 1
"""

ROUTE_EDGE_WEIGHTS_SQL = _EDGES + """
SELECT src, dst, CAST(count(*) AS BIGINT) AS count FROM edges
WHERE stops = 0 AND codeshare IS NULL GROUP BY src, dst
"""

ROUTE_TRIPLETS_SQL = """
SELECT r.airline, s.airport_id AS src_id, s.iata AS src_iata, s.city AS src_city,
       s.country AS src_country, d.airport_id AS dst_id, d.iata AS dst_iata, d.city AS dst_city,
       d.country AS dst_country
FROM routes r JOIN airports s ON r.source_airport_id = s.airport_id
JOIN airports d ON r.destination_airport_id = d.airport_id
"""


def _pagerank_sql(rounds: int = 10, reset: float = 0.15) -> str:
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
SELECT id, pr * (SELECT count(*) FROM r{rounds}) / (SELECT sum(pr) FROM r{rounds}) AS pagerank
FROM r{rounds}
""")
    return "".join(steps)


def _label_propagation_sql(rounds: int = 5) -> str:
    steps = [_EDGES + """,
w AS (SELECT src, dst, count(*) AS w FROM edges GROUP BY 1, 2),
l0 AS (SELECT id, id AS label FROM vertices)"""]
    for i in range(1, rounds + 1):
        steps.append(f""",
v{i} AS (SELECT w.dst AS id, l.label, w.w FROM w JOIN l{i - 1} l ON l.id = w.src
        UNION ALL SELECT w.src AS id, l.label, w.w FROM w JOIN l{i - 1} l ON l.id = w.dst),
b{i} AS (SELECT id, label FROM (
          SELECT id, label, row_number() OVER (PARTITION BY id ORDER BY sum(w) DESC, label) AS k
          FROM v{i} GROUP BY id, label) WHERE k = 1),
l{i} AS (SELECT l.id, coalesce(b.label, l.label) AS label FROM l{i - 1} l LEFT JOIN b{i} b USING (id))""")
    steps.append(f"\nSELECT id, label FROM l{rounds}\n")
    return "".join(steps)


AIRPORT_PAGERANK_SQL = _pagerank_sql()
AIRPORT_COMMUNITIES_SQL = _label_propagation_sql()

AIRPORT_PAGERANK_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, id) AS INT) AS rank, id, pagerank
FROM ({AIRPORT_PAGERANK_SQL}) ORDER BY pagerank DESC, id LIMIT 10
"""
