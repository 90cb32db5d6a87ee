"""DuckDB statements stating what the basket jobs return, over a view ``groceries``."""

MEMBER_ITEM_LISTS_SQL = """
SELECT member_number,
       list(item_description ORDER BY strptime(visit_date, '%d-%m-%Y'), item_description) AS items,
       CAST(count(*) AS BIGINT) AS n
FROM groceries WHERE item_description IS NOT NULL GROUP BY 1
"""

MEMBER_ITEM_POSITIONS_SQL = """
SELECT member_number,
       row_number() OVER (PARTITION BY member_number
                          ORDER BY strptime(visit_date, '%d-%m-%Y') NULLS FIRST, item_description) AS position,
       item_description
FROM groceries WHERE item_description IS NOT NULL
"""

_BASKETS_CTE = """
WITH pieces AS (
  SELECT member_number, lower(trim(unnest(string_split(item_description, '/')))) AS item
  FROM groceries WHERE item_description IS NOT NULL),
baskets AS (
  SELECT member_number, list_sort(list(DISTINCT item)) AS items
  FROM pieces WHERE item <> '' GROUP BY 1)
"""

MEMBER_BASKETS_SQL = _BASKETS_CTE + "SELECT member_number, items FROM baskets"

# Frequent single items and pairs; larger sets are checked in the unit tests.
FREQUENT_ITEMS_AND_PAIRS_SQL = _BASKETS_CTE + """,
n AS (SELECT count(*) AS n FROM baskets),
singles AS (
  SELECT [item] AS items, count(*) AS freq
  FROM (SELECT DISTINCT member_number, unnest(items) AS item FROM baskets) GROUP BY item),
flat AS (SELECT DISTINCT member_number, unnest(items) AS item FROM baskets),
pairs AS (
  SELECT [a.item, b.item] AS items, count(*) AS freq
  FROM flat a JOIN flat b ON a.member_number = b.member_number AND a.item < b.item
  GROUP BY a.item, b.item)
SELECT items, CAST(freq AS BIGINT) AS freq FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs)
WHERE freq >= ceil(0.1 * (SELECT n FROM n))
"""

LATER_PURCHASES_SQL = """
WITH bought AS (
  SELECT DISTINCT member_number, day, item FROM (
    SELECT member_number, try_strptime(visit_date, '%d-%m-%Y') AS day, lower(trim(unnest(string_split(item_description, '/')))) AS item
    FROM groceries WHERE item_description IS NOT NULL)
  WHERE item <> '' AND day IS NOT NULL),
buyers AS (SELECT item, count(DISTINCT member_number) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.item, b.item AS later_item, count(DISTINCT a.member_number) AS members
          FROM bought a JOIN bought b ON a.member_number = b.member_number AND a.day < b.day GROUP BY ALL)
SELECT p.item, later_item, CAST(members AS BIGINT) AS members, members / x.n AS confidence,
       members / x.n / (y.n / (SELECT count(DISTINCT member_number) FROM bought)) AS lift
FROM pairs p JOIN buyers x ON x.item = p.item JOIN buyers y ON y.item = later_item
"""
