"""Spelling variants against edit distances of all pairs."""

import random
from collections import Counter

import pytest

from quarry.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def _brute(counts: Counter) -> set:
    near = {w: [v for v in counts if _one_edit(v, w)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


def _texts() -> list[str | None]:
    pick = random.Random(3)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(4, 8))) for _ in range(400)]
    words += ["balloon", "ballooon", "balloo", "Balloon", "ÀLLOOO", "àllooo", "x" * 300, "x" * 301]
    texts = [" ".join(pick.choices(words, k=40)) + "3," for _ in range(150)]
    return [*texts, *texts[:5], None, "", "  12 ", " ".join(words * 3)]


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])  # the second splits lists and uses many buckets
def test_every_word_has_the_neighbours_of_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = _texts()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(lower) for t in texts for w in (t or "").replace("3,", " ").replace("12", " ").split())
    counts = Counter({w: n for w, n in runs.items() if n >= 3 and len(w) >= 5})
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling.spelling_variants(df).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == _brute(counts)


def test_tables_without_words(spark):
    for rows in ([], [(None,)], [("one two",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0
