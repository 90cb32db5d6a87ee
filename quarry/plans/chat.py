"""Batch jobs over chat lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import read_table
from ..streaming import transforms as tr


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated word over all chat lines (case kept, '' included)."""
    return tr.stream_word_count(read_table(spark, data_dir, "chat_lines"))
