"""Monthly series edges, forecasts, exact neighbours, reply validation and the split."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from spendflow.operators import ledger as L
from spendflow.operators import series as S
from spendflow.operators import summaries as SM

LEDGER = "line_id long, account_id long, date date, merchant_clean string, amount decimal(18,2), category string"


def test_calendar_fill_zero_and_carry(spark):
    rows = [(1, 1, dt.date(2024, 1, 5), "A", Decimal("-10.00"), "Food"),
            (2, 1, dt.date(2024, 3, 5), "A", Decimal("-30.00"), "Food")]
    led = spark.createDataFrame(rows, LEDGER)
    piv = {r.month: r.Food for r in S.month_category_pivot(led).collect()}
    assert piv == {dt.date(2024, 1, 1): -10.0, dt.date(2024, 2, 1): 0.0, dt.date(2024, 3, 1): -30.0}
    exp = {r.ds: r.y for r in S.monthly_expense_series(led).collect()}
    assert exp[dt.date(2024, 2, 1)] == -10.0
    series = S.category_month_series(led)
    assert series.count() == 3 * len(S.CATEGORIES)


def test_smoothing_edges(spark):
    ys = [1.0, 2.0, 9.0, 4.0]
    df = spark.createDataFrame([(1, "Food", dt.date(2024, m + 1, 1), y) for m, y in enumerate(ys)],
                               "account_id long, category string, ds date, y double")
    pairs = [r.y_smooth for r in S.smooth_pairs(df).orderBy("ds").collect()]
    assert pairs == [None, 1.5, 5.5, 6.5]
    neg = df.withColumn("y", -F.col("y") * 100)
    sm = S.smooth_expenses(neg.drop("category"), excluded=()).orderBy("ds").collect()
    assert [r.y_clean for r in sm] == [-100.0, -200.0, -900.0, -400.0]
    assert [r.y_smooth for r in sm] == [-200.0, -200.0, -400.0, -400.0]


def test_event_windows(spark):
    events = [("move", dt.date(2025, 8, 1), 0, 1), ("year_end", dt.date(2025, 12, 1), -1, 0),
              ("year_end", dt.date(2024, 12, 1), 0, 0)]
    df = spark.createDataFrame([(dt.date(2025, m, 1),) for m in range(7, 13)], "ds date")
    got = {r.ds.month: r.events for r in S.with_events(df, events).collect()}
    assert got == {7: [], 8: ["move"], 9: ["move"], 10: [], 11: ["year_end"], 12: ["year_end"]}


def test_holdout_and_trend(spark):
    df = spark.createDataFrame([(1, "Food", dt.date(2024, m, 1), 10.0 + 2 * m) for m in range(1, 9)],
                               "account_id long, category string, ds date, y double")
    test = [r.ds.month for r in S.holdout(df).filter("is_test").collect()]
    assert sorted(test) == [6, 7, 8]
    fc = {r.ds: r.yhat for r in S.linear_trend_forecast(df).collect()}
    assert fc[dt.date(2024, 9, 1)] == pytest.approx(28.0)
    err = S.trend_backtest(df).first()
    assert err.mae == pytest.approx(0.0, abs=1e-9)


def test_reply_validation(spark):
    # Made-up summary replies for the test, some deliberately broken.
    good = ('{"month": "2024-01", "total_spend": -12, "categories": [{"category": "Food", "monthly_spend": -1.5, '
            '"budget": 10, "overspend_percent": -85.0, "anomalies": ["budget_anomaly"], "rolling_mean": -1.5, '
            '"rolling_std": 0}], "recommendations": "ok", "extra": true}')
    cases = [
        (1, "\n" + good + "\n", True),
        (2, good.replace('"total_spend": -12', '"total_spend": "12"'), False),
        (3, good.replace('"month": "2024-01"', '"month": null'), False),
        (4, good[:60], False),
        (5, "Here is your summary!", False),
        (6, "", False),
        (7, good.replace('["budget_anomaly"]', '"budget_anomaly"'), False),
        (8, good.replace('"rolling_std": 0', '"rolling_std": 0, "x": 1').replace(', "recommendations": "ok"', ""), False),
    ]
    df = spark.createDataFrame([(i, 1, "2024-01", dt.datetime(2024, 2, 1), t) for i, t, _ in cases],
                               "reply_id long, account_id long, month string, received_at timestamp, reply_text string")
    got = {r.reply_id: r for r in SM.validate_replies(df).collect()}
    for i, _, valid in cases:
        assert got[i].valid == valid, i
        assert (got[i].reason is None) == valid
    assert got[1].month_out == "2024-01" and got[1].total_spend == -12.0


def test_split_is_pure_and_near_share(spark):
    df = spark.range(20000).select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("account_id"))
    a = L.train_test_split(df, seed=42)
    b = L.train_test_split(df.repartition(7).orderBy(F.rand(3)), seed=42)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("is_test").count() / 20000
    assert abs(share - 0.2) < 0.01


def test_fingerprint_equal_exactly_on_key(spark):
    rows = [(1, 1, dt.date(2024, 1, 1), "Shop", Decimal("-1.00"), "x"),
            (2, 1, dt.date(2024, 1, 1), " shop ", Decimal("-1.00"), "y"),
            (3, 1, dt.date(2024, 1, 1), "shop", Decimal("-1.01"), "x"),
            (4, 1, dt.date(2024, 1, 1), None, Decimal("-1.00"), "x"),
            (5, 1, dt.date(2024, 1, 1), None, Decimal("-1.00"), "x"),
            (6, 2, dt.date(2024, 1, 1), "shop", Decimal("-1.00"), "x")]
    df = spark.createDataFrame(rows, LEDGER)
    fp = {r.line_id: r.fp for r in df.select("line_id", L.fingerprint(df).alias("fp")).collect()}
    assert fp[1] == fp[2] and fp[4] == fp[5]
    assert len({fp[1], fp[3], fp[4], fp[6]}) == 4
