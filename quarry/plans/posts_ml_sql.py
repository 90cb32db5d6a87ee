"""DuckDB statements stating what the post metric and encoding jobs return, over ``posts``."""

from .posts_sql import CLEANED_POSTS_CTE, GOOD_POSTS_CTE

_LOVES = GOOD_POSTS_CTE + """,
loves AS (SELECT * FROM good WHERE num_reactions IS NOT NULL AND num_loves IS NOT NULL),
rule AS (SELECT num_loves::DOUBLE AS label, 0.1 * num_reactions AS prediction, status_type,
                num_reactions, num_loves FROM loves)
"""

REGRESSION_METRICS_SQL = _LOVES + """
SELECT CAST(count(*) AS BIGINT) AS n, avg((prediction - label) ^ 2) AS mse,
       sqrt(avg((prediction - label) ^ 2)) AS rmse,
       1 - avg((prediction - label) ^ 2) / var_pop(label) AS r2
FROM rule
"""

ACTUAL_VS_PREDICTED_SQL = _LOVES + """
SELECT CAST(trunc(label) AS BIGINT) AS actual, CAST(trunc(prediction) AS BIGINT) AS predicted,
       CAST(count(*) AS BIGINT) AS n
FROM rule GROUP BY 1, 2
"""

CLASSIFICATION_METRICS_SQL = GOOD_POSTS_CTE + """,
r AS (SELECT status_type AS y, CASE WHEN num_comments > 50 THEN 'video' ELSE 'photo' END AS p
      FROM good),
k AS (SELECT y AS k, count(*) AS actual, sum(CASE WHEN y = p THEN 1 ELSE 0 END) AS tp
      FROM r GROUP BY 1),
q AS (SELECT p AS k, count(*) AS predicted FROM r GROUP BY 1),
c AS (SELECT k.actual, k.tp,
             CASE WHEN coalesce(q.predicted, 0) > 0 THEN k.tp / q.predicted ELSE 0 END AS prec,
             k.tp / k.actual AS rec
      FROM k LEFT JOIN q USING (k))
SELECT CAST(sum(actual) AS BIGINT) AS n, sum(tp) / sum(actual) AS accuracy,
       1 - sum(tp) / sum(actual) AS test_error,
       sum(prec * actual) / sum(actual) AS precision, sum(rec * actual) / sum(actual) AS recall,
       sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * actual)
         / sum(actual) AS f1
FROM c
"""

TREND_LINE_SQL = _LOVES + """
SELECT CAST(count(*) AS BIGINT) AS n, regr_slope(num_loves, num_reactions) AS slope,
       regr_intercept(num_loves, num_reactions) AS intercept,
       CASE WHEN var_pop(num_reactions) > 0 THEN corr(num_loves, num_reactions) ^ 2 END AS r2
FROM loves
"""

SCATTER_GRID_SQL = _LOVES + """,
b AS (SELECT min(num_reactions)::DOUBLE AS x0, max(num_reactions)::DOUBLE AS x1,
             min(num_loves)::DOUBLE AS y0, max(num_loves)::DOUBLE AS y1 FROM loves)
SELECT status_type,
       CAST(CASE WHEN x1 <= x0 THEN 1
            ELSE least(greatest(floor((num_reactions::DOUBLE - x0) / ((x1 - x0) / 50)) + 1, 1), 50)
            END AS INT) AS x_bin,
       CAST(CASE WHEN y1 <= y0 THEN 1
            ELSE least(greatest(floor((num_loves::DOUBLE - y0) / ((y1 - y0) / 50)) + 1, 1), 50)
            END AS INT) AS y_bin,
       CAST(count(*) AS BIGINT) AS n
FROM loves, b GROUP BY 1, 2, 3
"""

_SCALED = GOOD_POSTS_CTE + """,
rows AS (SELECT * FROM good WHERE num_sads IS NOT NULL AND num_reactions IS NOT NULL),
sd AS (SELECT stddev_samp(num_sads) AS s1, stddev_samp(num_reactions) AS s2 FROM rows),
scaled AS (
  SELECT status_id, feed, status_type,
         CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE num_sads / s1 END AS sads_scaled,
         CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE num_reactions / s2 END AS reactions_scaled
  FROM rows, sd)
"""

STANDARDIZE_REACTIONS_SQL = _SCALED + """
SELECT status_id, feed, sads_scaled, reactions_scaled FROM scaled
"""

CLUSTER_SILHOUETTE_SQL = _SCALED + """,
pts AS (SELECT row_number() OVER () AS i, status_type AS c, sads_scaled AS x, reactions_scaled AS y
        FROM scaled WHERE status_type IS NOT NULL),
pair AS (SELECT p.i, p.c, q.c AS qc, avg((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2) AS d, count(*) AS m
         FROM pts p JOIN pts q ON p.i <> q.i GROUP BY 1, 2, 3),
own AS (SELECT i, d AS a FROM pair WHERE c = qc),
oth AS (SELECT i, min(d) AS b FROM pair WHERE c <> qc GROUP BY 1),
s AS (SELECT pts.i, CASE WHEN own.a IS NULL OR oth.b IS NULL THEN 0.0
                         WHEN greatest(own.a, oth.b) > 0 THEN (oth.b - own.a) / greatest(own.a, oth.b)
                         ELSE 0.0 END AS s
      FROM pts LEFT JOIN own USING (i) LEFT JOIN oth USING (i))
SELECT CAST(count(*) AS BIGINT) AS n, CAST((SELECT count(DISTINCT c) FROM pts) AS BIGINT) AS clusters,
       avg(s) AS silhouette
FROM s
"""

TYPE_INDEX_SQL = CLEANED_POSTS_CTE + """
SELECT status_type, n, CAST(row_number() OVER (ORDER BY n DESC, status_type) - 1 AS INT) AS index
FROM (SELECT status_type, CAST(count(*) AS BIGINT) AS n FROM cleaned
      WHERE status_type IS NOT NULL GROUP BY 1)
"""

TYPE_ONE_HOT_SQL = CLEANED_POSTS_CTE + """,
idx AS (SELECT status_type, row_number() OVER (ORDER BY n DESC, status_type) - 1 AS index,
               count(*) OVER () AS k
        FROM (SELECT status_type, count(*) AS n FROM cleaned WHERE status_type IS NOT NULL GROUP BY 1))
SELECT status_type,
       CASE WHEN k > 1 THEN list_transform(range(0, k - 1), lambda j: CASE WHEN j = index THEN 1.0 ELSE 0.0 END)
            ELSE []::DOUBLE[] END::DOUBLE[] AS vector
FROM idx
"""
