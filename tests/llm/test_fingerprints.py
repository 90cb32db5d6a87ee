"""Fingerprints against the votes of single terms and distances of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import fingerprints as fp


def _texts(count: int, words: int) -> list[str]:
    pick = random.Random(4)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(3000)]
    return [" ".join(pick.choices(vocabulary, k=words)) for _ in range(count)]


def test_likeness_falls_with_the_share_of_changed_words(spark):
    texts = _texts(80, 200)
    texts, other = texts[:40], texts[40:]
    rows = [(i, " ".join(a.split()[:200 - cut] + b.split()[:cut]), a, cut)
            for i, (a, b) in enumerate(zip(texts, other)) for cut in (0, 10, 100, 200)]
    df = spark.createDataFrame(rows, "i int, text string, old string, cut int")
    got = df.select("cut", fp.likeness(fp.fingerprint("text"), fp.fingerprint("old")).alias("x")).groupBy("cut").agg(
        F.min("x"), F.max("x")).collect()
    low, high = ({r["cut"]: r[k] for r in got} for k in (1, 2))
    assert low[0] == 1 and high[10] < 1 and low[10] > high[100] and low[100] > high[200]


def test_equal_texts_have_equal_fingerprints_wherever_they_stand():
    texts = [*_texts(3, 30_000), *_texts(5, 9), "one", "", None, " \n"]
    together = fp.text_fingerprints(pa.array(texts))
    for text, row in zip(texts, together):
        assert (fp.text_fingerprints(pa.array(["x y", text], pa.string()))[1] == row).all()
    assert not together[-3:].any() and together[:-3].any(axis=1).all()


@pytest.mark.parametrize("radius, block", [(7, fp.BLOCK), (7, 5), (2, fp.BLOCK), (0, fp.BLOCK)])
def test_every_fingerprint_within_the_radius_is_found(spark, monkeypatch, radius, block):
    monkeypatch.setattr(fp, "BLOCK", block)
    random = np.random.default_rng(1)
    bits = np.repeat(random.integers(0, 2, (30, fp.BITS), np.uint8), 8, axis=0)
    for row in bits:
        row[random.choice(fp.BITS, random.integers(0, 6), replace=False)] ^= 1
    names = [np.packbits(row).tobytes().hex() for row in bits]
    apart = (bits[:, None] != bits[None]).sum(axis=2)
    want = {n: (names.count(n), int(((d <= radius) & (d > 0)).sum())) for n, d in zip(names, apart)}
    df = spark.createDataFrame([(n, 1) for n in names] + [(None, 1)], "fingerprint string, digits int")
    got = fp.close_fingerprints(df, radius).collect()
    assert {r["fingerprint"]: (r["copies"], r["n_close"]) for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string")
    assert fp.close_fingerprints(empty.select(fp.digits(fp.fingerprint("text")).alias("fingerprint"))).count() == 0
