"""DuckDB statements stating what the series jobs return, over ``sales_history``."""

_SERIES = """
WITH rows AS (
  SELECT shop, CAST(try_strptime(month, '%Y-%m') AS DATE) AS month, sales FROM sales_history
  WHERE regexp_full_match(month, '[0-9]{4}-[0-9]{2}')),
per AS (SELECT shop, month, sum(sales) AS sales, count(*) AS n_rows FROM rows
        WHERE month IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT shop, min(month) AS lo, max(month) AS hi FROM per GROUP BY 1),
grid AS (SELECT shop, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
         FROM spans),
series AS (
  SELECT g.shop, g.month, CAST(p.sales AS BIGINT) AS sales, CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows
  FROM grid g LEFT JOIN per p USING (shop, month))
"""

MONTHLY_SERIES_SQL = _SERIES + "SELECT shop, month, sales, n_rows FROM series"

SERIES_TIME_SPLIT_SQL = _SERIES + """
SELECT shop, month, sales,
       CASE WHEN row_number() OVER (PARTITION BY shop ORDER BY month)
                 <= floor(count(*) OVER (PARTITION BY shop) * 0.8) THEN 'train' ELSE 'test' END AS side
FROM series WHERE sales IS NOT NULL
"""
