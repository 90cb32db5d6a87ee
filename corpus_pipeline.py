"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns what it keeps. ``run`` writes
every stage's result in the shared folder and hands the written table on, so that a
later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_copies, mixing, near_duplicates, packing, quality
from quarry.llm.queries import vocabulary
from quarry.session import stored
from quarry.sources import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.keep_good(docs, quality.train_quality(docs, read_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id stays."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, one stays."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out until the sources have their target weights."""
    return mixing.draw_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
