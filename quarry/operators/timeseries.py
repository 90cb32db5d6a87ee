"""Many keyed time series: build, split, unit-root test and ARIMA(1,1,1) forecasts.

Spark aggregates the raw rows into one point per (key, period) first, so a
series is at most one row per period whatever the input volume; the
per-series numerical work (least squares) then runs
in ``applyInPandas``, one group per key, spread across the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# ---------------------------------------------------------------- Spark side

def to_series(df: DataFrame, keys: str | Sequence[str], period: str, value: str, grain: str = "month") -> DataFrame:
    """One row per key and period from its first to its last period, gaps included.

    ``grain`` is the length of a period: year, quarter, month, week, day, or for times also hour or
    minute. ``value`` is summed over repeated periods (NULL when no value), ``n_rows``
    counts the input rows, so a repeated period shows 2 and a gap 0.
    """
    ks = _keys(keys)
    start = F.date_trunc(grain, period).cast(df.schema[period].dataType)
    rows = df.where(F.col(period).isNotNull()).withColumn(period, start)
    step = "INTERVAL 3 MONTH" if grain == "quarter" else f"INTERVAL 1 {grain}"
    per = rows.groupBy(*ks, period).agg(F.sum(value).alias(value),
                                        F.count(F.lit(1)).alias("n_rows"))
    spans = per.groupBy(*ks).agg(F.min(period).alias("__lo"), F.max(period).alias("__hi"))
    grid = spans.select(*ks, F.explode(F.sequence("__lo", "__hi", F.expr(step)))
                        .alias(period))
    return (grid.join(per, [*ks, period], "left")
                .select(*ks, period, value, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def time_split(series: DataFrame, keys: str | Sequence[str], period: str, value: str,
               train: float = 0.8) -> DataFrame:
    """Per key, the first floor(train x n) non-NULL points are 'train', the rest 'test'."""
    ks = _keys(keys)
    kept = series.where(F.col(value).isNotNull())
    w = Window.partitionBy(*ks)
    pos = F.row_number().over(w.orderBy(period))
    n = F.count(F.lit(1)).over(w)
    return kept.select(*ks, period, value, F.when(pos <= F.floor(n * train), F.lit("train"))
                       .otherwise(F.lit("test")).alias("side"))


def _grouped(series: DataFrame, keys: list[str], period: str, value: str, fn, schema: str) -> DataFrame:
    kept = series.where(F.col(value).isNotNull()).select(*keys, period, F.col(value).cast("double"))
    return kept.groupBy(*keys).applyInPandas(fn, schema)


def adf_test(series: DataFrame, keys: str | Sequence[str], period: str, value: str, lags: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant per series; without ``lags``, the AIC chooses them."""
    ks = _keys(keys)
    key_schema = series.select(*ks).schema.simpleString()[len("struct<"):-1]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        res = adf(pdf[value].to_numpy(dtype=float), lags)
        head = {k: pdf[k].iloc[0] for k in ks}
        return pd.DataFrame([{**head, "n": len(pdf), **res}])

    schema = f"{key_schema}, n bigint, lags int, statistic double, pvalue double, status string"
    return _grouped(series, ks, period, value, run, schema)


def arima_fit(series: DataFrame, keys: str | Sequence[str], period: str, value: str) -> DataFrame:
    """ARIMA(1,1,1) by conditional least squares per series: coefficients and fit summary."""
    ks = _keys(keys)
    key_schema = series.select(*ks).schema.simpleString()[len("struct<"):-1]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        fit = arima111(pdf[value].to_numpy(dtype=float))
        head = {k: pdf[k].iloc[0] for k in ks}
        return pd.DataFrame([{**head, "n": len(pdf), "phi": fit["phi"], "theta": fit["theta"],
                              "sigma2": fit["sigma2"], "css": fit["css"], "aic": fit["aic"],
                              "status": fit["status"]}])

    schema = (f"{key_schema}, n bigint, phi double, theta double, sigma2 double, css double, "
              "aic double, status string")
    return _grouped(series, ks, period, value, run, schema)


def arima_forecast(series: DataFrame, keys: str | Sequence[str], period: str, value: str,
                   steps: int = 12) -> DataFrame:
    """Mean forecasts for the ``steps`` months after each series' last point."""
    ks = _keys(keys)
    key_schema = series.select(*ks).schema.simpleString()[len("struct<"):-1]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        y = pdf[value].to_numpy(dtype=float)
        fit = arima111(y)
        head = {k: pdf[k].iloc[0] for k in ks}
        last = pd.Timestamp(pdf[period].iloc[-1])
        path = forecast111(y, fit, steps) if fit["status"] == "ok" else [None] * steps
        return pd.DataFrame([{**head, "step": h + 1,
                              period: (last + pd.DateOffset(months=h + 1)).date(),
                              "forecast": path[h]} for h in range(steps)])

    schema = f"{key_schema}, step int, {period} date, forecast double"
    return _grouped(series, ks, period, value, run, schema)


def forecast_backtest(split: DataFrame, keys: str | Sequence[str], period: str,
                      value: str) -> DataFrame:
    """Fit on each series' train side, forecast through its last test month, align by month."""
    ks = _keys(keys)
    key_schema = split.select(*ks).schema.simpleString()[len("struct<"):-1]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        head = {k: pdf[k].iloc[0] for k in ks}
        train = pdf[pdf["side"] == "train"]
        test = pdf[pdf["side"] == "test"]
        if test.empty:
            return pd.DataFrame(columns=[*ks, period, "actual", "forecast", "status"])
        y = train[value].to_numpy(dtype=float)
        fit = arima111(y) if len(y) else {"status": "skipped"}
        months = [pd.Timestamp(m) for m in test[period]]
        out = []
        if fit["status"] == "ok":
            last = pd.Timestamp(train[period].iloc[-1])
            horizon = (months[-1].year - last.year) * 12 + months[-1].month - last.month
            path = forecast111(y, fit, horizon)
            by_month = {(last + pd.DateOffset(months=h + 1)).date(): path[h] for h in range(horizon)}
        else:
            by_month = {}
        for m, actual in zip(months, test[value]):
            out.append({**head, period: m.date(), "actual": float(actual),
                        "forecast": by_month.get(m.date()), "status": fit["status"]})
        return pd.DataFrame(out)

    kept = split.select(*ks, period, F.col(value).cast("double"), "side")
    schema = f"{key_schema}, {period} date, actual double, forecast double, status string"
    return kept.groupBy(*ks).applyInPandas(run, schema)


def forecast_scorecard(split: DataFrame, keys: str | Sequence[str], period: str, value: str) -> DataFrame:
    """Whether ARIMA(1,1,1) forecasts beat repeating the last training value, per series.

    Points count as successive whatever lies between them. Columns: keys, n_train, n_test, phi, theta,
    arima_mae and naive_mae (mean absolute errors over the test points), best ('arima' or 'naive').
    With fewer than four training points there is no fit; a series without any has no row.
    """
    ks = _keys(keys)
    key_schema = split.select(*ks).schema.simpleString()[len("struct<"):-1]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(period)
        train, test = (pdf.loc[pdf["side"] == side, value].to_numpy(dtype=float) for side in ("train", "test"))
        if not len(train):
            return pd.DataFrame()
        row = {k: pdf[k].iloc[0] for k in ks} | {"n_train": len(train), "n_test": len(test), "phi": None, "theta": None,
                                                 "arima_mae": None, "naive_mae": None, "best": "naive"}
        if len(test):
            row["naive_mae"] = float(np.abs(test - train[-1]).mean())
        if len(train) >= 4:
            row["phi"], row["theta"] = least_squares_111(np.diff(train))
            if len(test):
                row["arima_mae"] = float(np.abs(test - forecast111(train, row, len(test))).mean())
                row["best"] = "arima" if row["arima_mae"] < row["naive_mae"] else "naive"
        return pd.DataFrame([row])

    kept = split.select(*ks, period, F.col(value).cast("double"), "side")
    return kept.groupBy(*ks).applyInPandas(run, f"{key_schema}, n_train bigint, n_test bigint, phi double, theta double, "
                                                "arima_mae double, naive_mae double, best string")


# ---------------------------------------------------------------- numerics (per series)

# MacKinnon (1994) approximate p-value surface for the constant-only ADF test:
# polynomial coefficients below and above tau = -1.61, and the clamp bounds.
_ADF_SMALLP = (2.1659, 1.4412, 0.038269)
_ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
_ADF_TAU_STAR, _ADF_TAU_MIN, _ADF_TAU_MAX = -1.61, -18.83, 2.74


def _phi(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    if stat > _ADF_TAU_MAX:
        return 1.0
    if stat < _ADF_TAU_MIN:
        return 0.0
    coef = _ADF_SMALLP if stat <= _ADF_TAU_STAR else _ADF_LARGEP
    return _phi(sum(c * stat ** i for i, c in enumerate(coef)))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def _adf_design(y: np.ndarray, lags: int, nobs: int | None = None):
    """Rows: Δy_t on [y_{t-1}, Δy_{t-1..t-lags}, 1], using the last ``nobs`` usable rows."""
    dy = np.diff(y)
    usable = len(dy) - lags
    nobs = usable if nobs is None else nobs
    rows = range(len(dy) - nobs, len(dy))
    x = np.array([[y[t]] + [dy[t - j] for j in range(1, lags + 1)] + [1.0] for t in rows])
    return dy[len(dy) - nobs:], x


def adf(y: np.ndarray, lags: int | None = None) -> dict:
    """ADF statistic (t-value of the lagged level), lags (chosen by AIC if not given) and p-value."""
    n = len(y)
    skipped = {"lags": None, "statistic": None, "pvalue": None, "status": "skipped"}
    if n < 4 or np.ptp(y) == 0:
        return skipped
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25)) if lags is None else lags
    nobs = len(y) - 1 - maxlag
    if nobs < 1:
        return skipped
    best = None
    for p in range(maxlag + 1) if lags is None else [lags]:
        dy, x = _adf_design(y, p, nobs)
        if x.shape[0] <= x.shape[1]:
            continue
        _, ssr = _ols(dy, x)
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return skipped
    p = best[1]
    dy, x = _adf_design(y, p)
    k = x.shape[1]
    if x.shape[0] <= k:
        return skipped
    beta, ssr = _ols(dy, x)
    sigma2 = ssr / (x.shape[0] - k)
    try:
        cov = sigma2 * np.linalg.inv(x.T @ x)
    except np.linalg.LinAlgError:
        return skipped
    se = math.sqrt(cov[0, 0]) if cov[0, 0] > 0 else 0.0
    if se == 0.0:
        return skipped
    stat = float(beta[0] / se)
    return {"lags": p, "statistic": stat, "pvalue": adf_pvalue(stat), "status": "ok"}


def _css(w: np.ndarray, phi: float, theta: float) -> tuple[float, np.ndarray]:
    """Conditional sum of squares of w_t = phi w_{t-1} + e_t + theta e_{t-1}, e before start = 0."""
    e = np.zeros(len(w))
    for t in range(1, len(w)):
        e[t] = w[t] - phi * w[t - 1] - theta * e[t - 1]
    return float(e[1:] @ e[1:]), e


# Values of theta tried at first, dense near -1 and 1, where the fit changes fastest; then between the best's neighbours.
_THETAS = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 403))[1:-1]
_NEAR_ONE = 1 - 1e-9


def least_squares_111(w: np.ndarray) -> tuple[float, float]:
    """The phi and theta, both between -1 and 1, with the least conditional sum of squares.

    With theta fixed, the errors are a line in phi, so its best value is known. That leaves
    one number to search for, over its whole range, so no start can lead to a poorer fit.
    """
    thetas = _THETAS
    for _ in range(4):
        a, b = np.zeros((2, len(w), len(thetas)))
        for t in range(1, len(w)):
            a[t] = w[t] - thetas * a[t - 1]
            b[t] = w[t - 1] - thetas * b[t - 1]
        weight = (b * b).sum(axis=0)
        phis = np.clip((a * b).sum(axis=0) / np.where(weight > 0, weight, 1), -_NEAR_ONE, _NEAR_ONE)
        best = int(np.argmin(((a - phis * b) ** 2).sum(axis=0)))
        found = float(phis[best]), float(thetas[best])
        thetas = np.linspace(thetas[max(best - 1, 0)], thetas[min(best + 1, len(thetas) - 1)], 41)
    return found


def arima111(y: np.ndarray) -> dict:
    """ARIMA(1,1,1) without constant by conditional least squares, |phi|, |theta| < 1."""
    empty = {"phi": None, "theta": None, "sigma2": None, "css": None, "aic": None,
             "status": "skipped"}
    if len(y) < 5 or np.ptp(y) == 0:
        return empty
    w = np.diff(y)
    phi, theta = least_squares_111(w)
    css, _ = _css(w, phi, theta)
    m = len(w) - 1
    sigma2 = css / m
    aic = m * math.log(sigma2) + 2 * 3 if sigma2 > 0 else None
    return {"phi": phi, "theta": theta, "sigma2": sigma2, "css": css, "aic": aic, "status": "ok"}


def forecast111(y: np.ndarray, fit: dict, steps: int) -> list[float]:
    """Recursive mean forecast of the differences, integrated back to levels."""
    w = np.diff(y)
    _, e = _css(w, fit["phi"], fit["theta"])
    level, prev_w, prev_e = float(y[-1]), float(w[-1]), float(e[-1])
    out = []
    for _ in range(steps):
        nxt = fit["phi"] * prev_w + fit["theta"] * prev_e
        level += nxt
        out.append(level)
        prev_w, prev_e = nxt, 0.0
    return out
