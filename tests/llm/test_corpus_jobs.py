"""Exact copies, mixing, packing, token files and the quality classifier on small made-up tables."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import exact_copies, mixing, packing, quality, token_files
from quarry.llm.queries import vocabulary
from quarry.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, source string, size int, name string"
TEXTS = [None, "", " ", "a", "a ", "long " * 9000, "long " * 9000 + "x", "long " * 9000, "é\n\n b", "a", None, "x" * 40, "x" * 40, "x" * 39 + "y"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7 % 97, t, ["b", None, "a"][i % 3], 1, None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    rows = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    same = {}
    for i, t in rows.items():
        same.setdefault(t, []).append(i)
    want = {i: (max(same[t]), len(same[t]), i == max(same[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows.items()}
    # Blocks of ten bytes, and a hash under which most blocks collide.
    for options in ({}, {"block": 10}, {"block": 10, "hashed": lambda b: F.crc32(b) % 3}):
        got = exact_copies.exact_copies(docs, **options).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert {r["doc_id"] for r in exact_copies.drop_exact_copies(docs).collect()} == {w[0] for w in want.values()}
    assert exact_copies.exact_copies(empty).count() == 0


def test_targets_share_what_is_beyond_a_limit(spark):
    sizes = spark.createDataFrame([("b", 1000), ("a", 10), (None, 500), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # Code-point order a, b, c, null has weights 3, 1, 2, 3; a, c and null reach their limits.
    assert got == {"a": 20.0, "b": 1510 * 1.5 - 20 - 1000, "c": 0.0, None: 1000.0}


def test_mixture_meets_its_targets(spark, empty):
    rnd = random.Random(1)
    rows = [(i, "w " * rnd.randrange(0, 60), f"s{min(i % 7, 3)}", 0, None) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in got)
    taken = {}
    for r in got:
        taken.setdefault(r["source"], [r["target"], 0])[1] += r["taken"]
    assert all(abs(t - n) <= 0.01 * t for t, n in taken.values())
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(3)).collect())) == sorted(map(tuple, got))
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(empty).count() == 0 and mixing.draw_mix(empty).count() == 0


def test_encoder_equals_plain_encoding():
    plain = Tokenizer.from_file(vocabulary())
    encoder, rnd = Encoder(vocabulary()), random.Random(1)
    texts = ["".join(rnd.choices("ab.,'s \n\t é1#　日\x85\x1c", k=30)) for _ in range(5000)] + [t or "" for t in TEXTS]
    texts += ["".join(rnd.choices(["<|endoftext|>", " ", "\n", "a", "'s", "ª", "µ"], k=12)) for _ in range(500)]
    want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want


def _ids(text):
    return [*Tokenizer.from_file(vocabulary()).encode(text or "", add_special_tokens=False).ids, 0]


def test_token_files_round_trip(docs, empty, scratch, spark):
    token_files.write_tokens(docs, os.path.join(scratch, "t"), vocabulary())
    table = token_files.read_tokens(spark, os.path.join(scratch, "t"))
    rows, start = {r["doc_id"]: r for r in table.collect()}, 0
    digests = {r["doc_id"]: r["ids_crc32"] for r in token_files.token_digests(table).collect()}
    for i, text in sorted((r["doc_id"], r["text"]) for r in docs.collect()):
        ids = _ids(text)
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids"]) == (start, len(ids), ids)
        assert digests[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(empty, os.path.join(scratch, "e"), vocabulary())
    assert token_files.token_digests(token_files.read_tokens(spark, os.path.join(scratch, "e"))).count() == 0


def test_packing(docs, empty, monkeypatch):
    many = docs.union(docs)
    for group in (packing.GROUP, 5):  # the second needs several rounds
        monkeypatch.setattr(packing, "GROUP", group)
        rows = packing.pack_documents(many, vocabulary(), capacity=64).collect()
        bins, pieces = {}, {}
        for r in rows:
            bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
            pieces.setdefault(r["doc_id"], []).append(r)
        for parts in bins.values():
            parts.sort()
            assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
            assert sum(n for _, n in parts) <= 64
        for r in docs.collect():
            ids, own = _ids(r["text"]), sorted(pieces[r["doc_id"]], key=lambda p: p["piece"])[::2]
            assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
            assert sum(p["length"] for p in own) == len(ids) and all(p["length"] == 64 for p in own[1:])
            assert all(p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"]:p["start"] + p["length"]], "<u4").tobytes()) for p in own)
    assert packing.pack_documents(empty, vocabulary()).count() == 0


def test_best_fit_wastes_little():
    weights = np.random.default_rng(1).integers(1, 900, 5000)
    bins = packing.best_fit(weights, 1000)
    assert np.bincount(bins, weights).max() <= 1000 and bins.max() + 1 <= 1.01 * weights.sum() / 1000 + 1


def test_quality_on_held_out_labels(spark, sf01, empty, docs):
    table = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    model = quality.train_quality(table, labels)
    rows = quality.score_quality(table, model).join(labels, "doc_id").where("held_out and quality is not null").collect()
    good = [r["predicted"] == r["quality"] for r in rows]
    assert np.mean(good) > 0.95
    assert np.mean([r["predicted"] for r in rows if r["quality"] == 1]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, model).collect())
    nothing = quality.train_quality(empty, labels)
    assert quality.score_quality(docs, nothing).where("score = 0.5 and predicted = 1").count() == len(TEXTS)
    assert quality.keep_good(empty, model).count() == 0


def test_words_are_counted_as_described():
    text = "a\x0bb é  c\x1cd \n"
    assert len(re.findall(mixing.WORD, text)) == 4
