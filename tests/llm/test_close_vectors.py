"""Close vectors against the cosines of all pairs."""

from dataclasses import replace

import numpy as np
import pytest

from quarry.llm import close_vectors as cv


def _brute(ids, vectors, cosine):
    x = np.asarray(vectors, np.float32).astype(np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    name = np.array(ids)
    while True:
        new = np.array([name[near[i]].min() for i in range(len(ids))])
        if (new == name).all():
            return near, {i: (int(near[k].sum()) - 1, int(name[k])) for k, i in enumerate(ids)}
        name = new


def _vectors():
    random = np.random.default_rng(5)
    base = random.standard_normal((300, 32))
    near = [base[k] + s * random.standard_normal(32) for k in range(40) for s in (0.05, 0.15, 0.25)]
    return [*base, *near, *([base[7]] * 30), *(3 * base[8:10])]


def test_links_and_groups(spark, monkeypatch):
    vectors = [[float(np.float32(v)) for v in row] for row in _vectors()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows = [(i + 1, v, None) for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector int")
    _, want = _brute([r[0] for r in rows[:len(vectors)]], vectors, 0.95)
    for block in (cv.BLOCK, 16):  # the second splits crowded directions
        monkeypatch.setattr(cv, "BLOCK", block)
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cv.close_vectors(df).collect()}
        assert len(got) == len(rows)
        assert all(got[i] == (0, i) for i in range(len(vectors) + 1, len(rows) + 1))
        assert all(got[i][0] <= want[i][0] for i in want)
        links = sum(n for n, _ in want.values())
        assert sum(got[i][0] for i in want) >= 0.95 * links
        assert sum(got[i] == want[i] for i in want) >= 0.95 * len(want)


@pytest.mark.parametrize("count", [50_000, 1_000_000, 10_000_000, 50_000_000])
@pytest.mark.parametrize("cosine", [0.95, 0.98])
def test_plan_finds_pairs_in_tables_of_any_size(count, cosine):
    filters = replace(cv.plan_filters(count, 64, cosine), seed=3)
    random = np.random.default_rng(4)
    x, z = random.standard_normal((2, 300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (x * z).sum(axis=1, keepdims=True) * x
    y = cosine * x + np.sqrt(1 - cosine ** 2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    codes = filters.codes()
    reached = [set(zip(*map(np.ndarray.tolist, cv.list_filters(v, filters, codes)))) for v in (x, y)]
    assert len({row for row, _ in reached[0] & reached[1]}) >= 0.95 * len(x)


def test_short_vectors(spark):
    vectors = np.random.default_rng(6).standard_normal((200, 3)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    _, want = _brute(range(200), vectors, 0.95)
    got = {r["vec_id"]: r["n_links"] for r in cv.close_vectors(df).collect()}
    # In three dimensions the pairs share their luck with the directions, so one table varies more.
    assert sum(got.values()) >= 0.9 * sum(n for n, _ in want.values()) > 0


def test_empty_table(spark):
    assert cv.close_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
