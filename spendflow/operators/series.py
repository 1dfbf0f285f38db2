"""Monthly series: calendar fill, pivot, expense totals, smoothing, events, hold-out, trend line.

Series are per account (and category) and one row per month, so their windows
are bounded by the calendar, not by the number of transactions: the heavy work
is the map-side-combined aggregation of ledger rows into months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CATEGORIES = ("Bills", "Food", "Grocery", "Other", "Shopping", "Utility", "cashback", "trip")
EXCLUDED_MONTHS = (dt.date(2025, 6, 1),)
CLIP_LOW, CLIP_HIGH = -1000.0, -10.0


def month_calendar(months: DataFrame, key: Sequence[str] = ("account_id",), col: str = "month") -> DataFrame:
    """Every month start between each key's first and last month, gaps included."""
    rng = months.groupBy(*key).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return rng.select(*key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("ds"))


def monthly_category_sums(ledger: DataFrame) -> DataFrame:
    return (ledger.withColumn("ds", F.trunc("date", "MM"))
            .groupBy("account_id", "category", "ds")
            .agg(F.sum("amount").alias("_s")))


def category_month_series(ledger: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """(account_id, category, ds, y): every account month crossed with the categories, zero-filled."""
    sums = monthly_category_sums(ledger)
    cal = month_calendar(sums, col="ds")
    grid = cal.withColumn("category", F.explode(F.array(*[F.lit(c) for c in categories])))
    return (grid.join(sums, ["account_id", "category", "ds"], "left")
            .select("account_id", "category", "ds", F.coalesce(F.col("_s").cast("double"), F.lit(0.0)).alias("y")))


def month_category_pivot(ledger: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per account and month, one DOUBLE column per category, zero-filled."""
    wide = (ledger.withColumn("ds", F.trunc("date", "MM"))
            .groupBy("account_id", "ds").pivot("category", list(categories)).agg(F.sum("amount")))
    cal = month_calendar(wide, col="ds")
    out = cal.join(wide, ["account_id", "ds"], "left")
    return out.select("account_id", F.col("ds").alias("month"),
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in categories])


def monthly_expense_series(ledger: DataFrame) -> DataFrame:
    """Monthly sum of negative amounts per account; gap months carry the previous month's value."""
    exp = (ledger.filter(F.col("amount") < 0).withColumn("ds", F.trunc("date", "MM"))
           .groupBy("account_id", "ds").agg(F.sum("amount").cast("double").alias("_y")))
    cal = month_calendar(exp, col="ds")
    w = Window.partitionBy("account_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    return (cal.join(exp, ["account_id", "ds"], "left")
            .select("account_id", "ds", F.last("_y", ignorenulls=True).over(w).alias("y")))


def clip(y: Column, low: float = CLIP_LOW, high: float = CLIP_HIGH) -> Column:
    """Clip to [low, high]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    return F.when(y.isNotNull(), F.least(F.greatest(y, F.lit(low)), F.lit(high)))


def median3(a: Column, b: Column, c: Column) -> Column:
    """Median of three values; NULL when any is NULL."""
    return F.when(a.isNotNull() & b.isNotNull() & c.isNotNull(),
                  F.greatest(F.least(a, b), F.least(F.greatest(a, b), c)))


def smooth_expenses(series: DataFrame, excluded: Sequence[dt.date] = EXCLUDED_MONTHS) -> DataFrame:
    """Clip, drop excluded months, centred 3-month median, then fill from the next and the previous value."""
    s = series.withColumn("y_clean", clip(F.col("y")))
    if excluded:
        s = s.filter(~F.col("ds").isin([F.lit(d) for d in excluded]))
    w = Window.partitionBy("account_id").orderBy("ds")
    s = s.withColumn("_m", median3(F.lag("y_clean").over(w), F.col("y_clean"), F.lead("y_clean").over(w)))
    back = Window.partitionBy("account_id").orderBy("ds").rowsBetween(0, Window.unboundedFollowing)
    fwd = Window.partitionBy("account_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_b", F.first("_m", ignorenulls=True).over(back))
    s = s.withColumn("y_smooth", F.coalesce(F.col("_b"), F.last("_b", ignorenulls=True).over(fwd)))
    return s.select("account_id", "ds", "y", "y_clean", "y_smooth")


def event_names(ds: Column, events: Sequence[tuple[str, dt.date, int, int]]) -> Column:
    """Sorted distinct holiday names whose window (ds + lower .. ds + upper months) covers ``ds``."""
    if not events:
        return F.array().cast("array<string>")
    hits = []
    for holiday, day, lower, upper in events:
        lo = F.add_months(F.lit(day), int(lower))
        hi = F.add_months(F.lit(day), int(upper))
        hits.append(F.when((ds >= lo) & (ds <= hi), F.lit(holiday)))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def with_events(series: DataFrame, events: Sequence[tuple[str, dt.date, int, int]]) -> DataFrame:
    out = series.withColumn("events", event_names(F.col("ds"), events))
    return out.withColumn("event", F.when(F.size("events") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def smooth_pairs(series: DataFrame) -> DataFrame:
    """Two-point centred median: (previous y + y) / 2; the first month is NULL."""
    w = Window.partitionBy("account_id", "category").orderBy("ds")
    return series.withColumn("y_smooth", (F.lag("y").over(w) + F.col("y")) / 2.0)


def holdout(series: DataFrame, key: Sequence[str] = ("account_id", "category"), n_test: int = 3) -> DataFrame:
    """Mark the ``n_test`` latest months of each series as test rows."""
    w = Window.partitionBy(*key).orderBy(F.col("ds").desc())
    return series.withColumn("is_test", F.row_number().over(w) <= n_test)


def _months_between(a: Column, b: Column) -> Column:
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def fit_lines(series: DataFrame, key: Sequence[str] = ("account_id", "category"), origin: DataFrame | None = None) -> DataFrame:
    """OLS line y = a + b*t per series, t in months since the series' first ds (or ``origin``'s)."""
    first = (origin if origin is not None else series).groupBy(*key).agg(F.min("ds").alias("_t0"))
    s = series.join(first, list(key)).withColumn("_t", _months_between(F.col("ds"), F.col("_t0")).cast("double"))
    fit = s.groupBy(*key).agg(
        F.first("_t0").alias("_t0"),
        F.max("ds").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope("y", "_t").alias("_b"),
        F.regr_intercept("y", "_t").alias("_a"),
        F.avg("y").alias("_ybar"),
    )
    single = (F.col("_n") == 1) | F.col("_b").isNull()
    return fit.select(*key, "_t0", "_last",
                      F.when(single, F.col("_ybar")).otherwise(F.col("_a")).alias("a"),
                      F.when(single, F.lit(0.0)).otherwise(F.col("_b")).alias("b"))


def linear_trend_forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """The fitted line evaluated at the ``horizon`` month starts after each series' last month."""
    fit = fit_lines(series)
    fut = fit.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    fut = fut.withColumn("ds", F.add_months("_last", F.col("_h")))
    t = _months_between(F.col("ds"), F.col("_t0")).cast("double")
    return fut.select("account_id", "category", "ds", (F.col("a") + F.col("b") * t).alias("yhat"))


def trend_backtest(series: DataFrame, n_test: int = 3, min_months: int = 5) -> DataFrame:
    """Hold out the latest months, fit the line on the rest, score MAE and RMSE per series."""
    key = ["account_id", "category"]
    counts = series.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_months)
    s = holdout(series.join(counts.select(*key), key, "left_semi"), key, n_test)
    fit = fit_lines(s.filter(~F.col("is_test")), key, origin=s)
    test = s.filter(F.col("is_test")).join(fit, key)
    t = _months_between(F.col("ds"), F.col("_t0")).cast("double")
    err = F.col("y") - (F.col("a") + F.col("b") * t)
    return test.groupBy(*key).agg(F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
