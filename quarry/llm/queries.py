"""The operators with production settings over a folder of tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources import read_table
from . import exact_copies as copies
from . import (close_vectors, mixing, near_duplicates, packing, page_text, passages, personal_data, quality,
               token_files)


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def main_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.page_texts(read_table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data.personal_data(docs, personal_data.train_field(docs))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, whatever their labels."""
    return close_vectors.close_vectors(read_table(spark, data_dir, "embeddings"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, and report each one's place and digest from the files."""
    path = work_path(spark, "tokens", os.urandom(6).hex())
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, vocabulary())
    return token_files.token_digests(token_files.read_tokens(spark, path))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary())


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return copies.exact_copies(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when sources weigh 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model)
