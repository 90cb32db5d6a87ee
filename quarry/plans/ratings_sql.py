"""DuckDB statements stating what the rating jobs return, over a view ``ratings``."""

BOOK_RATING_SUM_COUNT_SQL = """
SELECT book_id, sum(rating) AS rating_sum, CAST(count(*) AS BIGINT) AS n_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY 1
"""

BOOK_RATING_LOOKUP_SQL = """
SELECT user_id, rating FROM ratings
WHERE book_id = (SELECT book_id FROM ratings GROUP BY 1 ORDER BY count(*) DESC, book_id LIMIT 1)
"""

EXTREME_RATINGS_SQL = """
SELECT * FROM (
  (SELECT 'min' AS which, user_id, book_id, rating FROM ratings WHERE rating IS NOT NULL
   ORDER BY user_id, book_id, rating LIMIT 1)
  UNION ALL
  (SELECT 'max' AS which, user_id, book_id, rating FROM ratings WHERE rating IS NOT NULL
   ORDER BY user_id DESC, book_id DESC, rating DESC LIMIT 1))
"""

RATING_RECORD_COUNTS_SQL = """
SELECT user_id, book_id, rating, CAST(count(*) AS BIGINT) AS n FROM ratings GROUP BY ALL
"""

RATING_DISTINCT_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT book_id) AS BIGINT) AS books,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS BIGINT) AS distinct_rows,
       CAST(count(rating) AS BIGINT) AS rated_rows
FROM ratings
"""

SORTED_RATINGS_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, user_id, book_id) AS INT) AS rank,
       user_id, book_id, rating
FROM ratings WHERE rating IS NOT NULL
ORDER BY rating DESC, user_id, book_id LIMIT 20
"""

SIMILAR_BOOKS_SQL = """
WITH value AS (SELECT user_id, book_id, avg(rating) AS value
               FROM (SELECT DISTINCT user_id, book_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5) GROUP BY ALL),
away AS (SELECT user_id, book_id, value - avg(value) OVER (PARTITION BY user_id) AS away FROM value),
pairs AS (SELECT a.book_id AS book_id, b.book_id AS similar_book_id, count(*) AS common_readers,
                 round(sum(a.away * b.away) / sqrt(sum(a.away * a.away) * sum(b.away * b.away)), 6) AS similarity
          FROM away a JOIN away b ON a.user_id = b.user_id AND a.book_id <> b.book_id
          GROUP BY ALL HAVING count(*) >= 10 AND sum(a.away * a.away) >= 1e-9 AND sum(b.away * b.away) >= 1e-9),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, common_readers DESC, similar_book_id) AS INT) AS rank
           FROM pairs WHERE similarity > 0)
SELECT book_id, rank, similar_book_id, similarity, CAST(common_readers AS BIGINT) AS common_readers FROM ranked WHERE rank <= 10
"""
