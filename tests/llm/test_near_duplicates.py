"""Near-duplicate groups against a brute-force comparison of all texts."""

import random
import re

import numpy as np

from quarry.llm import near_duplicates as nd
from quarry.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def _shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _groups(rows, k, percent):
    sets = {i: _shingles(t, k) for i, t in rows}
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {i: low if c == high else c for i, c in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


def _texts():
    """Made-up word lists: copies of a few texts with some words changed, and odd rows."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t\n", "one", "One", "one two", "two one", "é É", "Same words here", "same WORDS here"]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.choice([8, 40, 120, 300]))
        for _ in range(rnd.choice([1, 4, 15])):
            copy = list(base)
            for _ in range(rnd.randrange(5)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append(rnd.choice([" ", "\n", "  "]).join(copy))
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def test_groups_equal_brute_force(spark):
    rows = _texts()
    df = spark.createDataFrame([(i, t, 0, None) for i, t in rows], "doc_id long, text string, size int, a string")
    for words, percent in ((3, 90), (5, 80), (2, 60)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
               for r in near_duplicate_groups(df, words=words, percent=percent).collect()}
        assert got == _groups(rows, words, percent)


def test_one_document_of_each_group_stays(spark):
    rows = _texts()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r["doc_id"] for r in drop_near_duplicates(df).collect())
    assert kept == sorted({c for _, c in _groups(rows, 5, 80).values()})


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_flipped_bits_never_rule_out_a_shared_shingle():
    random = np.random.default_rng(2)
    for size in (1, 50, 3000):
        x = np.unique(random.integers(0, 2**63, size)).astype(np.uint64)
        for shared in (0, size // 2, size):
            y = np.unique(np.concatenate([x[:shared], random.integers(0, 2**63, size - shared).astype(np.uint64)]))
            differing = int(np.bitwise_count((nd.flips(x) ^ nd.flips(y)).view(np.uint64)).sum())
            assert (len(x) + len(y) - differing) / 2 >= len(np.intersect1d(x, y))
            assert shared or size < 3000 or differing > nd.FLIPS / 3
