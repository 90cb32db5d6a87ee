"""DuckDB statement stating what the batch word count returns, over ``chat_lines``."""

BATCH_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM chat_lines) GROUP BY 1
"""
