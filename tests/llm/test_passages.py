"""Repeated passages against planted ones in made-up word lists."""

import random
import re

import numpy as np
import pyarrow as pa

from quarry.llm import passages as ps


def test_chains_ascend_and_cover():
    rnd = random.Random(3)
    for _ in range(200):
        matches = sorted({(rnd.randrange(60), rnd.randrange(60)) for _ in range(rnd.randrange(1, 25))})
        here, there = map(list, zip(*matches))
        found = ps.chains(here, there)
        assert sorted(m for c in found for m in c) == list(range(len(matches)))
        assert all(here[x] < here[y] and there[x] < there[y] for c in found for x, y in zip(c, c[1:]))
        # The best chain is as good as the best of all, by plain dynamic programming.
        best = []
        for m in range(len(matches)):
            best.append(1 + max([0, *(best[k] - ps.GAP * (here[m] - here[k] + there[m] - there[k]) for k in range(m)
                                      if here[k] < here[m] and there[k] < there[m])]))
        value = lambda c: len(c) - ps.GAP * (here[c[-1]] - here[c[0]] + there[c[-1]] - there[c[0]])
        assert abs(max(map(value, found)) - max(best)) < 1e-9


def test_circles_have_seeds_once():
    rnd = np.random.default_rng(1)
    text = rnd.integers(1, 2**63, 200).astype(np.uint64)
    twice = ps.seeds(np.concatenate([text, text]))
    assert len(twice) > 1.8 * len(ps.seeds(text)) > 10
    assert len(ps.seeds(np.tile(text[:2], 50_000))) <= 2


def test_alignments_of_many_places_at_once_equal_single_ones():
    rnd = np.random.default_rng(5)
    texts = [rnd.integers(0, 4, rnd.integers(1, 60)).astype("<u2") for _ in range(400)]
    for k in range(0, 400, 2):  # half of the pairs share most words
        if k % 4:
            texts[k + 1] = np.delete(texts[k], rnd.integers(0, len(texts[k]), 2)) if len(texts[k]) > 4 else texts[k]
    ours, theirs = texts[::2], texts[1::2]
    at, other = (np.array([rnd.integers(0, len(t) + 1) for t in side]) for side in (ours, theirs))
    first, other_first = (np.concatenate([[0], np.cumsum([len(t) for t in side])]) for side in (ours, theirs))
    a, b = np.concatenate(ours), np.concatenate(theirs)
    after = ps.words_reached(a, first[:-1] + at, first[1:], b, other_first[:-1] + other, other_first[1:], 1, 1000)
    before = ps.words_reached(a, first[:-1] + at - 1, first[:-1] - 1, b, other_first[:-1] + other - 1, other_first[:-1] - 1, -1, 1000)
    assert after.tolist() == [ps.extend(s, t, i, j)[2] for s, t, i, j in zip(ours, theirs, at, other)]
    assert before.tolist() == [ps.extend(s[:i][::-1], t[:j][::-1], 0, 0)[2] for s, t, i, j in zip(ours, theirs, at, other)]
    assert max(after) > 20 < max(before)


def test_no_pair_with_a_passage_is_left_out():
    rnd = np.random.default_rng(6)
    rows = []
    for _ in range(600):
        a = rnd.integers(0, 2**16, 90).astype("<u2")
        b = rnd.integers(0, 2**16, 90).astype("<u2")
        for _ in range(rnd.integers(1, 5)):  # runs that the two share, some apart
            n, i, j = rnd.integers(8, 30), *rnd.integers(0, 60, 2)
            b[j:j + n] = a[i:i + n]
        found = [(i, j) for i in range(85) for j in range(85) if (a[i:i + 6] == b[j:j + 6]).all()]
        keep = sorted(rnd.permutation(len(found))[:ps.FEW])
        rows.append((a, b, [found[k] for k in keep]))
    matches = pa.array([[{"place": i, "other": j} for i, j in m] for _, _, m in rows])
    codes, others = (pa.array([row[k].tobytes() for row in rows]) for k in (0, 1))
    may = ps.may_share(codes, others, matches, np.zeros(len(rows), np.int64), 30)
    does = np.array([bool(m and ps.shared_passages(a, b, *map(list, zip(*m)), 30)) for a, b, m in rows])
    assert may[does].all() and 0 < does.sum() <= may.sum() < len(rows)


def test_planted_passages(spark):
    rnd = random.Random(7)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}é" for _ in range(n)]
    passage = fresh(70)
    changed = list(passage)
    changed[20], changed[45:46] = "other", []
    texts = {i: fresh(rnd.randrange(20, 400)) for i in range(60)}
    for i in range(10, 40):
        texts[i][10:10] = changed if i % 3 == 0 else passage
    texts[50][5:5] = passage[:40]  # too short
    rows = [(i, rnd.choice([" ", "\n"]).join(t)) for i, t in texts.items()] + [(90, None), (91, ""), (92, "a b")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    got = ps.repeated_passages(df).collect()
    assert {r["doc_id"] for r in got} == set(range(11, 40))
    text = dict(rows)
    for r in got:
        assert r["source_id"] < r["doc_id"] and r["source_id"] in range(10, 40)
        for i, a, b in ((r["doc_id"], r["start"], r["stop"]), (r["source_id"], r["source_start"], r["source_stop"])):
            part = re.split(r"\s", text[i][a:b])
            assert part == (changed if i % 3 == 0 else passage)
        assert r["n_words"] >= 68


def test_single_pairs_of_edited_passages(spark):
    rnd = random.Random(11)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    rows = []
    for k in range(200):
        passage = fresh(60 if k % 2 else 100)
        edited = [rnd.choice(["new", "other"]) + str(i) if i % (10 if k % 4 < 2 else 15) == 9 else w for i, w in enumerate(passage)]
        rows += [(2 * k, " ".join(fresh(90) + passage + fresh(70))), (2 * k + 1, " ".join(fresh(50) + edited + fresh(80)))]
    got = ps.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["source_id"] == r["doc_id"] - 1 for r in got)
    assert len({r["doc_id"] for r in got}) >= 198


def test_earlier_partial_quotes(spark):
    rnd = random.Random(12)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    rows = []
    for k in range(100):
        passage = fresh(55)
        quotes = [passage[:40], passage[:30] + fresh(30) + passage[20:]] if k % 2 else [passage[10:50], passage[20:28] + fresh(9) + passage[:20]]
        for n, part in enumerate([*quotes, passage, passage]):
            rows.append((4 * k + n, " ".join(fresh(60) + part + fresh(60))))
    got = ps.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r["doc_id"] for r in got if r["source_id"] == r["doc_id"] - 1 and r["n_words"] == 55}
    assert found <= {4 * k + 3 for k in range(100)} and len(found) >= 98


def test_only_seeds_that_no_passage_explains_are_paired(spark, monkeypatch):
    rnd = random.Random(13)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    copied, passage = " ".join(fresh(300)), fresh(55)
    rows = [(i, copied) for i in range(20)]
    quotes = [passage[:40], passage, passage]  # the first has too little of it to be the source
    rows += [(20 + n, " ".join(fresh(60) + part + fresh(60))) for n, part in enumerate(quotes)]
    tables, stored = {}, ps.stored
    monkeypatch.setattr(ps, "stored", lambda df, label: tables.setdefault(label, []).append(stored(df, label)) or tables[label][-1])
    got = ps.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == {*range(1, 20), 22}
    first, _ = tables["sought"]
    assert {r["id"] for r in first.select("id").distinct().collect()} <= {20, 21, 22} and first.count() > 0


def test_empty_table(spark):
    assert ps.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
