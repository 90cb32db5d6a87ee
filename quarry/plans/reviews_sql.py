"""DuckDB statements stating what the review validation job returns, over ``reviews``."""

CLEAN_REVIEW_LABELS_SQL = """
SELECT review_id, trim(review_text) AS review_text, CAST(r AS INT) AS rating FROM (
  SELECT *, try_cast(trim(rating) AS DOUBLE) AS r FROM reviews)
WHERE trim(review_text) IS NOT NULL AND trim(review_text) <> ''
  AND r IS NOT NULL AND NOT isnan(r) AND r = floor(r) AND abs(r) < 2147483648
"""
