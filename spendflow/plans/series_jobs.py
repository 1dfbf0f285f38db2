"""Monthly series, straight-line trends, forecasts and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators import forecast as FC
from spendflow.operators import series as S
from spendflow.plans import inputs
from spendflow.sources.sinks import job_dir, write_json

FORECAST_CATEGORIES = ("Food", "Grocery", "Utility")
CATEGORY_CHANGEPOINT_SCALE = 0.3
TOTAL_CHANGEPOINT_SCALE = 0.6


def category_month_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.category_month_series(inputs.ledger(spark, base_dir))


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category series, checkpointed: it is small (one row per account, month and
    category) and read by several branches, so the ledger under it is built once."""
    return category_month_series(spark, base_dir).checkpoint(eager=True)


def month_category_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.month_category_pivot(inputs.ledger(spark, base_dir))


def monthly_expense_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.monthly_expense_series(inputs.ledger(spark, base_dir))


def expense_series_smoothed(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.smooth_expenses(monthly_expense_series(spark, base_dir).checkpoint(eager=True))


def event_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    out = S.with_events(category_month_series(spark, base_dir), inputs.events(spark, base_dir))
    return out.select("account_id", "category", "ds", "events", "event")


def series_smoothing(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.smooth_pairs(category_month_series(spark, base_dir))


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.holdout(category_month_series(spark, base_dir)).select("account_id", "category", "ds", "is_test")


def linear_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.linear_trend_forecast(_series(spark, base_dir))


def trend_backtest_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.trend_backtest(_series(spark, base_dir))


def category_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next three months for Food, Grocery and Utility per account; the last five points per series.

    Also writes one JSON document (line) per account mapping category to its points.
    """
    out_dir = out_dir or job_dir(spark, "category_forecast")
    key = ["account_id", "category"]
    series = _series(spark, base_dir).filter(F.col("category").isin(list(FORECAST_CATEGORIES)))
    rows = FC.with_future(series, key)
    fc = FC.forecast_series(rows, key, inputs.events(spark, base_dir), CATEGORY_CHANGEPOINT_SCALE)
    out = FC.last_points(fc, key, 5).select(*key, "ds", "yhat", "yhat_lower", "yhat_upper").checkpoint(eager=True)
    point = F.struct(F.date_format("ds", "yyyy-MM-dd").alias("ds"), "yhat", "yhat_lower", "yhat_upper")
    per_cat = out.groupBy(*key).agg(F.array_sort(F.collect_list(point)).alias("points"))
    write_json(per_cat.groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "points"))).alias("forecasts")),
        f"{out_dir}/category_forecasts")
    return out


def category_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.backtest(_series(spark, base_dir), ["account_id", "category"],
                       inputs.events(spark, base_dir), CATEGORY_CHANGEPOINT_SCALE)


def total_spend_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return FC.backtest(expense_series_smoothed(spark, base_dir), ["account_id"],
                       inputs.events(spark, base_dir), TOTAL_CHANGEPOINT_SCALE, y_col="y_smooth")


def forecast_budget_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's forecast spend of Food, Grocery and Utility per account against the budget."""
    key = ["account_id", "category"]
    series = _series(spark, base_dir).filter(F.col("category").isin(list(FORECAST_CATEGORIES)))
    fc = FC.forecast_series(FC.with_future(series, key), key, inputs.events(spark, base_dir),
                            CATEGORY_CHANGEPOINT_SCALE)
    return FC.budget_alerts(fc, inputs.budgets(spark, base_dir))
