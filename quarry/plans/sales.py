"""Jobs over monthly shop sales: series with gaps, splits, unit-root tests and forecasts.

Each shop is one series. Raw rows are summed per (shop, month) first, so the
per-shop numerical fits see at most one point per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_month
from ..operators import timeseries as ts
from ..sources import read_table

FORECAST_STEPS = 12


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_history")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shop and month from its first to its last month; repeats summed, gaps shown."""
    rows = sales_table(spark, data_dir).select("shop", parse_month("month").alias("month"), "sales")
    return ts.to_series(rows, "shop", "month", "sales")


def series_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, the first 80% of months with sales for training and the rest for testing."""
    return ts.time_split(monthly_series(spark, data_dir), "shop", "month", "sales")


def series_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller unit-root test of every shop series."""
    return ts.adf_test(monthly_series(spark, data_dir), "shop", "month", "sales")


def series_arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA(1,1,1) coefficients and fit summary per shop."""
    return ts.arima_fit(monthly_series(spark, data_dir), "shop", "month", "sales")


def series_arima_forecast(spark: SparkSession, data_dir: str,
                          steps: int = FORECAST_STEPS) -> DataFrame:
    """Mean forecasts for the next ``steps`` months of every shop."""
    return ts.arima_forecast(monthly_series(spark, data_dir), "shop", "month", "sales", steps)


def series_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on each shop's first 80% of months; forecast and actual for the rest, by month."""
    return ts.forecast_backtest(series_time_split(spark, data_dir), "shop", "month", "sales")


def shop_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, whether ARIMA(1,1,1) forecasts of the held-out months beat repeating the last known sale."""
    return ts.forecast_scorecard(series_time_split(spark, data_dir), "shop", "month", "sales")
