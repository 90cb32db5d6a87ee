"""DuckDB statements stating what the post jobs return, used as test oracles.

Each constant is one query over a view named ``posts``.
"""

_COUNTS = ["num_reactions", "num_comments", "num_shares", "num_likes", "num_loves",
           "num_wows", "num_hahas", "num_sads", "num_angrys"]

# The shared cleaning step, as a CTE named ``cleaned``.
CLEANED_POSTS_CTE = """
WITH cleaned AS (
  SELECT status_id, feed,
         status_type AS raw_type, status_published AS raw_published,
         nullif(lower(trim(status_type)), '') AS status_type,
         try_strptime(status_published, '%m/%d/%Y %H:%M') AS published,
""" + ",\n".join(f"         try_cast(replace(trim({c}), ',', '') AS BIGINT) AS {c}" for c in _COUNTS) + """,
         loaded_at,
         (nullif(lower(trim(status_type)), '') IS NULL
          OR try_strptime(status_published, '%m/%d/%Y %H:%M') IS NULL
""" + "\n".join(f"          OR (coalesce(trim({c}), '') <> '' AND try_cast(replace(trim({c}), ',', '') AS BIGINT) IS NULL)"
                for c in _COUNTS) + """
         ) AS bad
  FROM posts
)
"""

GOOD_POSTS_CTE = CLEANED_POSTS_CTE + """,
good AS (
  SELECT DISTINCT status_id, feed, status_type, published, """ + ", ".join(_COUNTS) + """, loaded_at
  FROM cleaned WHERE NOT bad
)
"""

TOP_POST_TYPES_PER_YEAR_SQL = CLEANED_POSTS_CTE + """
SELECT year, rank, status_type, n FROM (
  SELECT year, status_type, n,
         CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, status_type DESC) AS INT) AS rank
  FROM (SELECT CAST(year(published) AS INT) AS year, status_type, CAST(count(*) AS BIGINT) AS n
        FROM cleaned WHERE published IS NOT NULL AND status_type IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 2
"""

COMMONEST_POST_TYPE_PER_YEAR_SQL = CLEANED_POSTS_CTE + """
SELECT year, status_type, n FROM (
  SELECT year, status_type, n,
         row_number() OVER (PARTITION BY year ORDER BY n DESC, status_type DESC) AS r
  FROM (SELECT CAST(year(published) AS INT) AS year,
               upper(substr(status_type, 1, 1)) || substr(status_type, 2) AS status_type,
               CAST(count(*) AS BIGINT) AS n
        FROM cleaned
        WHERE published IS NOT NULL AND status_type IN ('photo', 'video', 'link', 'status')
        GROUP BY 1, 2))
WHERE r = 1
"""

FEED_INNER_JOIN_SQL = """
SELECT l.status_id, l.status_type AS left_type, l.status_published AS left_published,
       l.num_reactions AS left_reactions, r.status_type AS right_type,
       r.status_published AS right_published, r.num_reactions AS right_reactions,
       r.num_shares AS right_shares
FROM (SELECT * FROM posts WHERE feed = 'FB2') l
JOIN (SELECT * FROM posts WHERE feed = 'FB3') r ON l.status_id = r.status_id
"""

FEED_LEFT_JOIN_SQL = FEED_INNER_JOIN_SQL.replace("\nJOIN", "\nLEFT JOIN")
FEED_RIGHT_JOIN_SQL = FEED_INNER_JOIN_SQL.replace("\nJOIN", "\nRIGHT JOIN").replace(
    "SELECT l.status_id,", "SELECT r.status_id,")
FEED_FULL_JOIN_SQL = FEED_INNER_JOIN_SQL.replace("\nJOIN", "\nFULL JOIN").replace(
    "SELECT l.status_id,", "SELECT coalesce(l.status_id, r.status_id) AS status_id,")

FEED_UNION_SUMMARY_SQL = CLEANED_POSTS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT num_reactions) AS BIGINT) AS distinct_reactions,
       min(num_reactions) AS min_reactions, max(num_reactions) AS max_reactions,
       CAST(sum(num_reactions) AS BIGINT) AS sum_reactions,
       CAST(sum(DISTINCT num_reactions) AS BIGINT) AS sum_distinct,
       avg(num_reactions) AS mean_reactions,
       first(status_id ORDER BY published ASC, status_id ASC)
         FILTER (WHERE published IS NOT NULL) AS first_status_id,
       first(status_id ORDER BY published DESC, status_id ASC)
         FILTER (WHERE published IS NOT NULL) AS last_status_id
FROM cleaned WHERE feed IN ('FB2', 'FB3')
"""

DISTINCT_POST_ROWS_SQL = "SELECT DISTINCT * FROM posts"

POST_COUNTS_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM posts)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT status_id) AS BIGINT) AS distinct_status_ids,
       CAST(count(num_reactions) AS BIGINT) AS typed_rows
FROM posts
"""

CLEAN_POST_EXPORT_SQL = GOOD_POSTS_CTE + "SELECT * FROM good"
POSTS_CSV_EXPORT_SQL = CLEAN_POST_EXPORT_SQL

POST_SNAPSHOT_MERGE_SQL = GOOD_POSTS_CTE + """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY loaded_at DESC, feed DESC) AS r
  FROM good)
WHERE r = 1
"""

POST_TYPE_COUNTS_SQL = CLEANED_POSTS_CTE + """
SELECT status_type, CAST(count(*) AS BIGINT) AS n FROM cleaned GROUP BY 1
"""

MEAN_REACTIONS_BY_TYPE_SQL = CLEANED_POSTS_CTE + """
SELECT status_type, CAST(round_even(avg(num_reactions), 2) AS DOUBLE) AS mean_reactions
FROM cleaned WHERE status_type IS NOT NULL AND num_reactions IS NOT NULL GROUP BY 1
"""

BIN_POSTS_2018_SQL = """
SELECT *, nullif(lower(trim(status_type)), '') AS bin FROM posts
WHERE nullif(lower(trim(status_type)), '') IS NOT NULL
  AND year(try_strptime(status_published, '%m/%d/%Y %H:%M')) = 2018
"""

ACTIVE_MONTHS_2018_SQL = CLEANED_POSTS_CTE + """
SELECT DISTINCT CAST(month(published) AS INT) AS month FROM cleaned WHERE year(published) = 2018
"""

REACTIONS_ABOVE_THRESHOLD_BY_YEAR_SQL = CLEANED_POSTS_CTE + """
SELECT CAST(year(published) AS INT) AS year, list_sort(list(num_reactions)) AS reactions,
       CAST(count(*) AS BIGINT) AS n
FROM cleaned WHERE published IS NOT NULL AND num_reactions > 3000 GROUP BY 1
"""

REACTIONS_INDEX_BY_TYPE_SQL = CLEANED_POSTS_CTE + """
SELECT status_type, list_sort(list(nullif(trim(p), ''))
                              FILTER (WHERE nullif(trim(p), '') IS NOT NULL)) AS postings,
       CAST(count(nullif(trim(p), '')) AS BIGINT) AS n
FROM (SELECT nullif(lower(trim(status_type)), '') AS status_type, num_reactions AS p FROM posts)
WHERE status_type IS NOT NULL GROUP BY 1
"""

RANKED_REACTIONS_BY_YEAR_SQL = CLEANED_POSTS_CTE + """
SELECT CAST(year(published) AS INT) AS year,
       row_number() OVER (PARTITION BY year(published) ORDER BY num_reactions) AS position, num_reactions
FROM cleaned WHERE published IS NOT NULL AND num_reactions > 3000
"""

REACTION_POSTINGS_BY_TYPE_SQL = """
SELECT status_type, row_number() OVER (PARTITION BY status_type ORDER BY posting) AS position, posting
FROM (SELECT nullif(lower(trim(status_type)), '') AS status_type, nullif(trim(num_reactions), '') AS posting FROM posts)
WHERE status_type IS NOT NULL AND posting IS NOT NULL
"""

POPULAR_POSTS_SQL = """
SELECT status_id, feed, status_type, status_published,
       try_cast(replace(trim(num_reactions), ',', '') AS BIGINT) AS num_reactions
FROM posts WHERE try_cast(replace(trim(num_reactions), ',', '') AS BIGINT) > 3000
"""

EXPORT_GROWTH_SQL = GOOD_POSTS_CTE + """
SELECT CAST(year(a.published) AS INT) AS year, a.status_type, CAST(count(*) AS BIGINT) AS posts,
       CAST(sum(a.num_reactions) AS BIGINT) AS reactions_before, CAST(sum(b.num_reactions) AS BIGINT) AS reactions_after,
       CAST(count(*) FILTER (b.num_reactions > a.num_reactions) AS BIGINT) AS grown
FROM good a JOIN good b ON a.status_id = b.status_id AND a.feed = 'FB2' AND b.feed = 'FB3'
WHERE a.num_reactions IS NOT NULL AND b.num_reactions IS NOT NULL GROUP BY ALL
"""

CSV_COLUMN_TYPES_SQL = """
WITH cells AS (
""" + "  UNION ALL\n".join(f"  SELECT '{c}' AS column_name, nullif(trim({c}), '') AS value FROM posts\n"
                          for c in ["status_id", "feed", "status_type", "status_published", *_COUNTS]) + """),
counted AS (
  SELECT column_name, count(value) AS filled, count(DISTINCT value) AS distinct_values,
         count(*) FILTER (regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL) AS whole,
         count(*) FILTER (regexp_full_match(value, '-?[0-9]+([.][0-9]+)?')) AS number,
         count(*) FILTER (try_strptime(value, '%m/%d/%Y %H:%M') IS NOT NULL) AS moment
  FROM cells GROUP BY 1),
typed AS (
  SELECT *, CASE WHEN filled = 0 THEN 'string' WHEN whole >= 0.95 * filled THEN 'bigint' WHEN number >= 0.95 * filled THEN 'double'
                 WHEN moment >= 0.95 * filled THEN 'timestamp' ELSE 'string' END AS type FROM counted)
SELECT column_name, type, CAST(filled AS BIGINT) AS filled, CAST(distinct_values AS BIGINT) AS distinct_values,
       CAST(filled - CASE type WHEN 'bigint' THEN whole WHEN 'double' THEN number WHEN 'timestamp' THEN moment ELSE filled END AS BIGINT) AS misfits
FROM typed
"""

PAGE_MONTHLY_REPORT_SQL = GOOD_POSTS_CTE + """,
latest AS (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY loaded_at DESC, feed DESC) AS r FROM good),
current AS (SELECT status_id, split_part(status_id, '_', 1) AS page_id, CAST(date_trunc('month', published) AS DATE) AS month,
                   coalesce(num_reactions, 0) AS reactions, coalesce(num_comments, 0) AS comments, coalesce(num_shares, 0) AS shares
            FROM latest WHERE r = 1),
months AS (SELECT page_id, month, count(*) AS posts, sum(reactions) AS reactions, sum(comments) AS comments, sum(shares) AS shares,
                  first(status_id ORDER BY reactions DESC, status_id) AS top_post FROM current GROUP BY ALL)
SELECT m.page_id, m.month, CAST(m.posts AS BIGINT) AS posts, CAST(m.reactions AS BIGINT) AS reactions, CAST(m.comments AS BIGINT) AS comments,
       CAST(m.shares AS BIGINT) AS shares, CAST(b.reactions AS BIGINT) AS previous_reactions,
       m.reactions / nullif(b.reactions, 0) - 1 AS change, m.top_post
FROM months m LEFT JOIN months b ON b.page_id = m.page_id AND b.month + INTERVAL 1 MONTH = m.month
"""
