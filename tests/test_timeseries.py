"""Series jobs: gaps and repeats, splits, and planted coefficients recovered per key."""

import datetime as dt
import math

import numpy as np
import pytest

from quarry.operators import timeseries as ts


def _series_rows(shop, values, start=(2017, 1)):
    y, m = start
    rows = []
    for v in values:
        rows.append((shop, dt.date(y, m, 1), None if v is None else int(v)))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return rows


def test_to_series_shows_gaps_and_sums_repeats(spark):
    # Sales rows made up for the test: a repeated month, a gap and a NULL value.
    rows = [("a", dt.date(2020, 1, 1), 5), ("a", dt.date(2020, 1, 1), 7), ("a", dt.date(2020, 3, 1), 1),
            ("a", dt.date(2020, 4, 1), None), ("b", dt.date(2021, 6, 1), 2)]
    df = spark.createDataFrame(rows, "shop string, month date, sales bigint")
    got = sorted(tuple(r) for r in ts.to_series(df, "shop", "month", "sales").collect())
    assert got == [("a", dt.date(2020, 1, 1), 12, 2), ("a", dt.date(2020, 2, 1), None, 0),
                   ("a", dt.date(2020, 3, 1), 1, 1), ("a", dt.date(2020, 4, 1), None, 1),
                   ("b", dt.date(2021, 6, 1), 2, 1)]


def test_time_split_takes_floor_of_80_percent(spark):
    df = spark.createDataFrame(_series_rows("a", range(1, 11)) + _series_rows("b", [1, 2, 3]),
                               "shop string, month date, sales bigint")
    split = ts.time_split(df, "shop", "month", "sales").collect()
    sides = {(r["shop"], r["month"]): r["side"] for r in split}
    assert sum(1 for (s, _), v in sides.items() if s == "a" and v == "train") == 8
    assert sum(1 for (s, _), v in sides.items() if s == "b" and v == "train") == 2


def test_adf_separates_stationary_from_random_walk(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(0, 1, 200)
    ar = [0.0]
    for e in noise[1:]:
        ar.append(0.3 * ar[-1] + e)
    walk = np.cumsum(rng.normal(0, 1, 200))
    rows = _series_rows("ar", [1000 + 10 * v for v in ar]) + _series_rows("walk", [1000 + 10 * v for v in walk]) \
        + _series_rows("flat", [5] * 30) + _series_rows("short", [1, 2])
    df = spark.createDataFrame(rows, "shop string, month date, sales bigint")
    got = {r["shop"]: r for r in ts.adf_test(df, "shop", "month", "sales").collect()}
    assert got["ar"]["status"] == "ok" and got["ar"]["pvalue"] < 0.01
    assert got["walk"]["pvalue"] > 0.05
    assert got["flat"]["status"] == "skipped" and got["flat"]["statistic"] is None
    assert got["short"]["status"] == "skipped"


def test_adf_pvalue_matches_critical_values():
    assert ts.adf_pvalue(-3.43) == pytest.approx(0.01, abs=0.002)
    assert ts.adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.005)
    assert ts.adf_pvalue(-2.57) == pytest.approx(0.10, abs=0.01)
    assert ts.adf_pvalue(-20) == 0.0 and ts.adf_pvalue(3) == 1.0


def test_adf_statistic_matches_direct_least_squares():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(0, 1, 120)) + 0.05 * np.arange(120)
    res = ts.adf(y)
    p = res["lags"]
    dy = np.diff(y)
    rows = range(p, len(dy))
    x = np.array([[y[t]] + [dy[t - j] for j in range(1, p + 1)] + [1.0] for t in rows])
    target = dy[p:]
    beta = np.linalg.solve(x.T @ x, x.T @ target)
    resid = target - x @ beta
    s2 = resid @ resid / (len(target) - x.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[0, 0])
    assert res["statistic"] == pytest.approx(beta[0] / se)


def test_arima_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(11)
    rows = []
    for shop, (phi, theta) in {"s1": (0.6, 0.3), "s2": (-0.4, 0.2)}.items():
        e = rng.normal(0, 1, 600)
        w = [0.0]
        for t in range(1, 600):
            w.append(phi * w[-1] + e[t] + theta * e[t - 1])
        y = 10_000 + np.cumsum(w) * 10
        rows += _series_rows(shop, [round(v) for v in y], start=(1970, 1))
    df = spark.createDataFrame(rows, "shop string, month date, sales bigint")
    got = {r["shop"]: r for r in ts.arima_fit(df, "shop", "month", "sales").collect()}
    assert got["s1"]["phi"] == pytest.approx(0.6, abs=0.1) and got["s1"]["theta"] == pytest.approx(0.3, abs=0.1)
    assert got["s2"]["phi"] == pytest.approx(-0.4, abs=0.15) and got["s2"]["theta"] == pytest.approx(0.2, abs=0.15)


def test_forecast_continues_a_trend_and_backtest_aligns_months(spark):
    rows = _series_rows("line", [100 + 5 * i for i in range(24)])
    df = spark.createDataFrame(rows, "shop string, month date, sales bigint")
    fc = sorted(ts.arima_forecast(df, "shop", "month", "sales", steps=3).collect(), key=lambda r: r["step"])
    assert [r["month"] for r in fc] == [dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1)]
    assert fc[0]["forecast"] == pytest.approx(220, abs=1.0)
    split = ts.time_split(df, "shop", "month", "sales")
    bt = ts.forecast_backtest(split, "shop", "month", "sales").collect()
    assert len(bt) == 24 - math.floor(0.8 * 24)
    assert all(abs(r["actual"] - r["forecast"]) < 2 for r in bt)


def _squares(w, phi, theta):
    e, total = np.zeros(np.broadcast(phi, theta).shape), 0.0
    for t in range(1, len(w)):
        e = w[t] - phi * w[t - 1] - theta * e
        total = total + e * e
    return total


@pytest.mark.parametrize("kind", ["noise", "trend", "waves", "jumps", "short", "flat"])
def test_least_squares_stay_close_to_the_best_of_a_fine_grid(kind):
    rng = np.random.default_rng(5)
    y = {"noise": rng.normal(0, 50, 90), "trend": 7.0 * np.arange(80) + rng.normal(0, 1, 80),
         "waves": 100 * np.sin(np.arange(100) / 2) + rng.normal(0, 5, 100), "jumps": np.repeat(rng.normal(0, 90, 9), 9),
         "short": np.array([3.0, 9.0, 4.0, 4.0]), "flat": np.full(20, 5.0)}[kind]
    w = np.diff(y)
    phi, theta = ts.least_squares_111(w)
    assert -1 < phi < 1 and -1 < theta < 1
    grid = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 1500))[1:-1]
    assert _squares(w, phi, theta) <= _squares(w, grid[:, None], grid).min() + 0.001 * (w @ w)


def test_scorecard_compares_forecasts_with_the_last_training_value(spark):
    rows = (_series_rows("line", [100 + 5 * i for i in range(30)]) + _series_rows("few", [9, 1, 5, 7]) + _series_rows("one", [4])
            + _series_rows("gaps", [1, None, 3, 4, None, 9, 2, 8]))
    df = spark.createDataFrame(rows, "shop string, month date, sales bigint")
    got = {r["shop"]: r for r in ts.forecast_scorecard(ts.time_split(df, "shop", "month", "sales"), "shop", "month", "sales").collect()}
    assert set(got) == {"line", "few", "gaps"}
    assert got["line"]["best"] == "arima" and got["line"]["arima_mae"] < 1
    assert got["line"]["naive_mae"] == np.mean([5 * i for i in range(1, 7)])
    assert tuple(got["few"])[1:] == (3, 1, None, None, None, 2.0, "naive")
    phi, theta = got["gaps"]["phi"], got["gaps"]["theta"]
    d, e = [2, 1, 5], 0.0  # training values 1, 3, 4, 9
    for t in (1, 2):
        e = d[t] - phi * d[t - 1] - theta * e
    step = phi * d[-1] + theta * e
    want = (abs(9 + step - 2) + abs(9 + step + phi * step - 8)) / 2
    assert got["gaps"]["arima_mae"] == pytest.approx(want) and got["gaps"]["naive_mae"] == 4


def test_series_by_day_and_fixed_lags(spark):
    rows = [("a", dt.datetime(2024, 1, 30, 7), 1), ("a", dt.datetime(2024, 1, 30, 9), 2), ("a", dt.datetime(2024, 2, 1, 0), 4)]
    got = ts.to_series(spark.createDataFrame(rows, "k string, at timestamp, v bigint"), "k", "at", "v", grain="day").collect()
    assert sorted((r["at"].day, r["v"], r["n_rows"]) for r in got) == [(1, 4, 1), (30, 3, 2), (31, None, 0)]
    assert ts.adf(np.random.default_rng(1).normal(size=60), lags=2)["lags"] == 2
