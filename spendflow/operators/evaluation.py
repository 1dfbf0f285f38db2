"""Detector evaluation: confusion counts and scores, and the threshold sweep.

The sweep evaluates every setting of a threshold grid in one aggregation pass:
each setting contributes four conditional counts to a single global aggregate,
so the scored rows are read once and never multiplied by the grid.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.operators.anomalies import combine, flags

Z_GRID = (2.5, 3.0, 3.5)
BUDGET_GRID = (1.0, 1.1)
OTHER_GRID = (0.2, 0.3, 0.4)


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def with_scores(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to tp/fp/fn/tn columns; a zero denominator gives 0."""
    p = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def confusion(pred: Column, truth: Column, suffix: str = "") -> list[Column]:
    """The four confusion counts as aggregate columns named tp, fp, fn, tn (plus ``suffix``)."""
    return [
        F.count_if(pred & truth).alias(f"tp{suffix}"),
        F.count_if(pred & ~truth).alias(f"fp{suffix}"),
        F.count_if(~pred & truth).alias(f"fn{suffix}"),
        F.count_if(~pred & ~truth).alias(f"tn{suffix}"),
    ]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Each line's latest review by (reviewed_at, review_id); undecided verdicts dropped."""
    v = reviews.groupBy("line_id").agg(
        F.max_by("is_anomaly", F.struct("reviewed_at", "review_id")).alias("verdict"))
    return v.filter(F.col("verdict").isNotNull())


def evaluate_per_account(scored: DataFrame, reviews: DataFrame, prediction: str = "any_anomaly") -> DataFrame:
    """tp, fp, fn, tn, precision, recall and F1 per account against analyst verdicts."""
    j = scored.select("line_id", "account_id", F.col(prediction).alias("_pred")).join(latest_verdicts(reviews), "line_id")
    counts = j.groupBy("account_id").agg(*confusion(F.col("_pred"), F.col("verdict")))
    return with_scores(counts)


def threshold_sweep(scored: DataFrame, truth: str = "any_anomaly", z_grid=Z_GRID, budget_grid=BUDGET_GRID,
                    other_grid=OTHER_GRID, combine_logic: str = "any") -> DataFrame:
    """Confusion counts and scores of every grid setting against a label column, in one pass."""
    settings = list(product(z_grid, budget_grid, other_grid))
    t = F.col(truth)
    aggs = []
    for i, (z, b, o) in enumerate(settings):
        spike, budget, other = flags(F.col("z_score"), F.col("budget_utilization"), F.col("_other_share"), z, b, o)
        pred = combine(spike, budget, other, combine_logic)
        aggs += confusion(pred, t, suffix=f"_{i}")
    one = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(z).alias("z_thresh"), F.lit(b).alias("budget_thresh"), F.lit(o).alias("other_ratio_thresh"),
                 F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"),
                 F.col(f"fn_{i}").alias("fn"), F.col(f"tn_{i}").alias("tn"))
        for i, (z, b, o) in enumerate(settings)
    ])
    return with_scores(one.select(F.explode(rows).alias("s")).select("s.*"))


def rank_settings(sweep: DataFrame) -> DataFrame:
    """Settings ranked by F1, best first, ties by the thresholds ascending.

    The sweep has one row per grid setting, so the ranking window is tiny.
    """
    w = Window.orderBy(F.col("f1").desc(), "z_thresh", "budget_thresh", "other_ratio_thresh")
    return sweep.select(F.row_number().over(w).cast("int").alias("rank"),
                        "z_thresh", "budget_thresh", "other_ratio_thresh", "f1")
