"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over a few transformed statistics of a text,
with a covariance shrunk towards a diagonal one. A text's score is the
probability of the good class, from the difference of the two log densities;
their Cholesky factors are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .shingles import text_bytes, word_hashes

STATISTICS = ["words", "word_length", "distinct", "repeats", "upper", "digits", "marks", "symbols", "lines", "entropy"]


def _kinds() -> np.ndarray:
    """Which bytes are letters, capitals, digits, usual punctuation, other signs and line feeds."""
    kinds = np.zeros((256, 6))
    for byte in range(256):
        char = chr(byte)
        letter = byte >= 128 or char.isalpha()
        kinds[byte] = [letter, byte < 128 and char.isupper(), byte < 128 and char.isdigit(), char in ".,;:'\"()-?",
                       byte > 32 and not letter and not char.isdigit() and char not in ".,;:'\"()-?", char == "\n"]
    return kinds


KINDS = _kinds()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, transformed to be roughly symmetric; null counts as empty."""
    data, bounds = text_bytes(texts)
    hashes, words = word_hashes(texts)
    out = np.zeros((len(texts), len(STATISTICS)))
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    for i in range(len(texts)):
        seen = np.bincount(data[bounds[i]:bounds[i + 1]], minlength=256)
        own = hashes[words[i]:words[i + 1]]
        size, n = max(1, seen.sum()), max(1, len(own))
        letters, upper, digits, marks, symbols, lines = seen @ KINDS
        p = seen[seen > 0] / size
        out[i] = [np.log1p(len(own)), np.log1p(letters / n), np.log(max(1, len(np.unique(own)))) / np.log(n + 1),
                  np.sqrt(same[words[i] + 1:words[i + 1]].sum() / n), np.sqrt(upper / size), np.sqrt(digits / size),
                  np.sqrt(marks / size), np.sqrt(symbols / size), np.sqrt(lines / n), -(p * np.log(p)).sum()]
    return out


@dataclass
class QualityModel:
    """Per class (0: bad, 1: good): log prior less half the log determinant, mean, inverse Cholesky factor."""

    offsets: list[float]
    means: list[np.ndarray]
    whiten: list[np.ndarray]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """How likely each row of statistics is of the good class."""
        if not self.offsets:
            return np.full(len(x), 0.5)
        bad, good = (o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1)
                     for o, m, w in zip(self.offsets, self.means, self.whiten))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))

    def score(self, text: Column | str) -> Column:
        """The score of a text column as a Spark expression."""
        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            parts = [self.probability(text_statistics(texts.slice(i, 1000))) for i in range(0, len(texts), 1000)]
            return pa.array(np.concatenate([np.zeros(0), *parts]))
        return score(text)


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit on rows (x: statistics, good: 0 or 1); every other value of ``good`` is ignored.

    Sums and sums of products are added up in Spark, so that all labelled rows
    count. A class's covariance is shrunk towards its diagonal, and that towards
    the mean variance. Without rows of both classes every score is one half.
    """
    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    rows = {r[0]: r[1:] for r in labelled.where("good in (0, 1)").groupBy("good").agg(F.count("*"), *sums).collect()}
    if set(rows) != {0, 1}:
        return QualityModel([], [], [])
    total = rows[0][0] + rows[1][0]
    model = QualityModel([], [], [])
    for good in (0, 1):
        n, mean = rows[good][0], np.array(rows[good][1:1 + d]) / rows[good][0]
        cov = np.zeros((d, d))
        cov[np.tril_indices(d)] = np.array(rows[good][1 + d:]) / n
        cov = cov + np.tril(cov, -1).T - np.outer(mean, mean)
        scale = np.diag(cov).clip(0)
        target = np.diag((1 - shrinkage) * scale + shrinkage * scale.mean() + 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * cov + shrinkage * target + 1e-9 * np.eye(d))
        model.offsets.append(float(np.log(n / total) - np.log(np.diag(factor)).sum()))
        model.means.append(mean)
        model.whiten.append(np.linalg.inv(factor))
    return model


def statistics_of(text: Column | str) -> Column:
    """A text column's statistics as an array column."""
    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [text_statistics(texts.slice(i, 1000)) for i in range(0, len(texts), 1000)]
        rows = np.concatenate([np.zeros((0, len(STATISTICS))), *parts])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()),
                                        pa.array(rows.ravel()))
    return statistics(text)


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> QualityModel:
    """Fit on the labelled documents that are not held out. Null texts count as empty."""
    known = labels.where(F.col(doc_id).isNotNull() & ~held_out(doc_id)).select(doc_id, F.col(label).alias("good"))
    return fit_quality(docs.select(doc_id, statistics_of(text).alias("x")).join(known, doc_id))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Every document's held_out, score (0 to 1) and predicted (1 if the score reaches ``threshold``)."""
    return (docs.select(doc_id, F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"), model.score(text).alias("score"))
                .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents whose score reaches ``threshold``, with all their columns."""
    return docs.where(model.score(text) >= threshold)
