"""Window features, detectors and their edge rules on small made-up ledgers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendflow.operators import anomalies as A
from spendflow.operators import features as FE

LEDGER = "line_id long, account_id long, date date, merchant_clean string, amount decimal(18,2), category string"


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def seven_rows(spark, account=1):
    amounts = ["-10.00", "-20.00", "-30.00", "-40.00", "-50.00", "-10.00", "-10.00"]
    return [(account * 100 + i, account, dt.date(2023, 9, 1 + i), "SHOP", Decimal(a), "Food")
            for i, a in enumerate(amounts)]


EXPECTED = [  # amount, cumulative, rolling_mean, rolling_std, z_score
    ("-10.00", "-10.00", -10.0, 0.0, 0.0),
    ("-20.00", "-30.00", -15.0, 7.07, -0.71),
    ("-30.00", "-60.00", -20.0, 10.0, -1.0),
    ("-40.00", "-100.00", -25.0, 12.91, -1.16),
    ("-50.00", "-150.00", -30.0, 15.81, -1.27),
    ("-10.00", "-160.00", -30.0, 15.81, 1.27),
    ("-10.00", "-170.00", -28.0, 17.89, 1.01),
]


@pytest.mark.parametrize("block_rows", [1_000_000, 2, 3])
def test_window_values_match_worked_example(spark, block_rows):
    df = ledger(spark, seven_rows(spark))
    out = FE.create_features(df, {"Food": Decimal("120.00")}, order="date", block_rows=block_rows)
    rows = out.orderBy("line_id").collect()
    for r, (amt, cum, mean, std, z) in zip(rows, EXPECTED):
        assert r.amount == Decimal(amt)
        assert r.cumulative_category_spend == Decimal(cum)
        assert (r.rolling_mean, r.rolling_std, r.z_score) == (mean, std, z)
        assert r.monthly_spend_category == Decimal("-170.00")
        assert r.budget_utilization == 1.42


def test_blocked_and_plain_agree_across_accounts(spark):
    rows = []
    for acc in range(1, 4):
        for i in range(40):
            day = dt.date(2024, 1 + (i * 7 % 12), 1 + i % 27)
            cat = ["Food", "Other", "Bills"][(i + acc) % 3]
            rows.append((acc * 1000 + (i * 37) % 40, acc, day, f"M{i % 5}", Decimal(f"-{(i * 13) % 97 + 1}.{i % 10}5"), cat))
    df = ledger(spark, rows)
    budgets = {"Food": Decimal("100.00"), "Bills": Decimal("0.00")}
    for order in ("date", "arrival"):
        plain = FE.create_features(df, budgets, order=order).drop("_blk")
        split = FE.create_features(df, budgets, order=order, block_rows=4).drop("_blk")
        cols = ["line_id", *FE.FEATURE_COLUMNS]
        assert sorted(plain.select(cols).collect()) == sorted(split.select(cols).collect())


def test_results_ignore_input_partitioning(spark):
    df = ledger(spark, seven_rows(spark, 1) + seven_rows(spark, 2))
    a = FE.create_features(df, {}, order="date").select("line_id", *FE.FEATURE_COLUMNS)
    b = FE.create_features(df.repartition(5), {}, order="date").select("line_id", *FE.FEATURE_COLUMNS)
    assert sorted(a.collect()) == sorted(b.collect())


def test_last_running_sum_equals_month_total(spark):
    df = ledger(spark, seven_rows(spark))
    out = FE.create_features(df, {}, order="date")
    last = out.orderBy(F.col("line_id").desc()).first()
    assert last.cumulative_category_spend == last.monthly_spend_category


def test_spike_cannot_fire_with_current_row_but_prior_window_can(spark):
    amounts = ["-1", "-1", "-1", "-1", "-1000"]
    rows = [(i, 1, dt.date(2024, 1, 1 + i), "X", Decimal(a), "Food") for i, a in enumerate(amounts)]
    feats = FE.create_features(ledger(spark, rows), {"Food": Decimal("5000")}, order="date",
                               extra_frames=(FE.PRIOR_FRAME,))
    last = feats.orderBy(F.col("line_id").desc()).first()
    assert last.z_score == -1.79
    flagged = A.detect_anomalies(feats).orderBy(F.col("line_id").desc()).first()
    assert not flagged.spike_anomaly
    assert A.detect_anomalies(feats, z_thresh=1.5).orderBy(F.col("line_id").desc()).first().spike_anomaly
    prior = A.prior_window_spikes(feats).orderBy(F.col("line_id").desc()).first()
    assert prior.z_score == -999.0 and prior.spike_anomaly
    first = A.prior_window_spikes(feats).orderBy("line_id").first()
    assert first.z_score is None and not first.spike_anomaly


def test_budget_flag_uses_rounded_utilisation(spark):
    rows = [(1, 1, dt.date(2024, 1, 2), "A", Decimal("-120.50"), "Food"),
            (2, 2, dt.date(2024, 1, 2), "A", Decimal("-121.00"), "Food")]
    out = A.detect_anomalies(FE.create_features(ledger(spark, rows), {"Food": Decimal("120")}, order="date"))
    got = {r.account_id: (r.budget_utilization, r.budget_anomaly) for r in out.collect()}
    assert got == {1: (1.0, False), 2: (1.01, True)}


def test_other_flag_uses_unrounded_share(spark):
    def month(acc, n_other, n):
        return [(acc * 100 + i, acc, dt.date(2024, 1, 1 + i), "X", Decimal("-1"), "Other" if i < n_other else "Food")
                for i in range(n)]
    out = A.detect_anomalies(FE.create_features(ledger(spark, month(1, 3, 10) + month(2, 7, 23)), {}, order="date"))
    got = {r.account_id: (r.other_ratio, r.other_anomaly) for r in out.collect()}
    assert got == {1: (0.3, False), 2: (0.3, True)}


def test_majority_and_bad_mode(spark):
    rows = [(1, 1, dt.date(2024, 1, 2), "A", Decimal("-500"), "Other")]
    feats = FE.create_features(ledger(spark, rows), {"Other": Decimal("10")}, order="date")
    r = A.detect_anomalies(feats, combine_logic="majority").first()
    assert r.budget_anomaly and r.other_anomaly and r.any_anomaly
    with pytest.raises(ValueError):
        A.detect_anomalies(feats, combine_logic="weighted")


def test_anomaly_messages(spark):
    rows = [(1, 1, dt.date(2024, 10, 2), "A", Decimal("-500"), "Other")]
    scored = A.detect_anomalies(FE.create_features(ledger(spark, rows), {"Other": Decimal("10")}, order="date"))
    got = sorted((r.flag, r.message) for r in A.anomaly_messages(scored).collect())
    assert got == [("budget", "Budget exceeded in Other for October 2024"),
                   ("other", "Other anomaly in Other on 2024-10-02")]


@pytest.mark.parametrize("order", ["date", "arrival"])
def test_busy_days_and_incoming_rows_are_cut_evenly(spark, order):
    rows = [(i if i % 2 else None, 1, dt.date(2024, 1, 1 + (i % 40 == 0)), "SHOP", Decimal(i % 90 + 1), "Food") for i in range(4000)]
    df = (ledger(spark, rows).withColumn("uid", F.when(F.col("line_id").isNull(), F.monotonically_increasing_id().cast("string")))
          .filter(F.lit(order == "arrival") | F.col("line_id").isNotNull()).checkpoint(eager=True))
    cut = FE.create_features(df, {}, order=order, block_rows=200).checkpoint(eager=True)
    sizes = [r["count"] for r in cut.groupBy("_blk").count().collect()]
    assert len(sizes) >= df.count() / 300 and max(sizes) <= 500  # nearly all rows share one day
    cols = ["line_id", "uid", *FE.FEATURE_COLUMNS] if order == "arrival" else ["line_id", *FE.FEATURE_COLUMNS]
    whole = FE.create_features(df, {}, order=order).select(cols)
    assert whole.exceptAll(cut.select(cols)).count() == 0 and cut.count() == df.count()


def test_windows_hold_rows_without_the_months_of_their_block(spark):
    """A block's months are as long as many rows; joined below the windows they would be sorted with every row."""
    out = FE.create_features(ledger(spark, seven_rows(spark)), {"Food": Decimal("120.00")})
    nodes = [line.lstrip(" :+-*(0123456789)") for line in out._jdf.queryExecution().executedPlan().toString().splitlines()]
    joins = [i for i, node in enumerate(nodes) if "Join" in node.split(" ")[0]]
    windows = [i for i, node in enumerate(nodes) if node.startswith("Window ")]
    assert joins[0] < windows[0]


def test_a_busy_group_is_cut_by_default(spark):
    n = 600_000
    rows = spark.range(n).select(F.col("id").alias("line_id"), F.lit(1).cast("long").alias("account_id"),
                                 F.lit(dt.date(2024, 1, 1)).alias("date"), F.lit("SHOP").alias("merchant_clean"),
                                 F.lit(Decimal("-1.00")).cast("decimal(18,2)").alias("amount"), F.lit("Food").alias("category"))
    out = FE.create_features(rows, {})
    counted = out.groupBy("_blk").agg(F.count("*").alias("n"), F.min(F.col("cumulative_category_spend") + F.col("line_id")).alias("lo"),
                                      F.max(F.col("cumulative_category_spend") + F.col("line_id")).alias("hi")).collect()
    assert sum(r.n for r in counted) == n and max(r.n for r in counted) < n / 2
    assert {(r.lo, r.hi) for r in counted} == {(-1, -1)}  # the running sum goes on from block to block
