"""Anomaly detectors on feature rows, their combination, reasons and messages.

* spike: |z_score| > z_thresh;
* budget: the rounded budget utilisation > budget_thresh (whole category-month);
* other: the unrounded share of the month's rows in ``Other`` > other_ratio_thresh.

A NULL input makes its flag false.  ``any`` combines with OR, ``majority`` needs
two of three; any other mode is an error.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.dates import month_name
from spendflow.functions.numeric import round_ratio
from spendflow.operators.features import budget_lookup

FLAG_COLUMNS = ("spike_anomaly", "budget_anomaly", "other_anomaly", "any_anomaly")
DEFAULTS = {"z_thresh": 3.0, "budget_thresh": 1.0, "other_ratio_thresh": 0.3}


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def flags(z: Column, utilization: Column, other_share: Column,
          z_thresh, budget_thresh, other_ratio_thresh) -> tuple[Column, Column, Column]:
    """The three detector flags for thresholds given as numbers or columns."""
    return (_flag(F.abs(z) > _as_col(z_thresh)),
            _flag(utilization > _as_col(budget_thresh)),
            _flag(other_share > _as_col(other_ratio_thresh)))


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def combine(spike: Column, budget: Column, other: Column, combine_logic: str = "any") -> Column:
    if combine_logic == "any":
        return spike | budget | other
    if combine_logic == "majority":
        return (spike.cast("int") + budget.cast("int") + other.cast("int")) >= 2
    raise ValueError(f"combine_logic must be 'any' or 'majority', got {combine_logic!r}")


def detect_anomalies(features: DataFrame, z_thresh: float = 3.0, budget_thresh: float = 1.0,
                     other_ratio_thresh: float = 0.3, combine_logic: str = "any") -> DataFrame:
    """Add the four flag columns to feature rows (needs ``_other_share`` from the feature stage)."""
    spike, budget, other = flags(F.col("z_score"), F.col("budget_utilization"), F.col("_other_share"),
                                 z_thresh, budget_thresh, other_ratio_thresh)
    any_flag = combine(spike, budget, other, combine_logic)
    return (features.withColumn("spike_anomaly", spike)
            .withColumn("budget_anomaly", budget)
            .withColumn("other_anomaly", other)
            .withColumn("any_anomaly", any_flag))


def reasons(df: DataFrame | None = None) -> Column:
    """Sorted names of the raised flags."""
    names = ["budget_anomaly", "other_anomaly", "spike_anomaly"]
    return F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))


def with_reasons(scored: DataFrame) -> DataFrame:
    return scored.withColumn("reasons", reasons())


def prior_window_spikes(features: DataFrame, z_thresh: float = 3.0) -> DataFrame:
    """Spikes against the up to 5 rows before the current one (the ``prior`` frame)."""
    z = F.col("prior_z")
    return features.select(
        "line_id", "account_id",
        F.col("prior_mean"), F.col("prior_std"),
        z.alias("z_score"),
        _flag(F.abs(z) > F.lit(float(z_thresh))).alias("spike_anomaly"),
    )


def budget_utilization(ledger: DataFrame, budgets: Mapping[str, Decimal]) -> DataFrame:
    """Monthly category spend against budget, one row per account, month and category."""
    agg = (ledger.withColumn("month", F.trunc("date", "MM"))
           .groupBy("account_id", "month", "category")
           .agg(F.sum("amount").cast("decimal(18,2)").alias("spend")))
    budget = budget_lookup(budgets, F.col("category"))
    spend_c = (F.col("spend") * 100).cast("long")
    budget_c = (F.col("budget") * 100).cast("long")
    return (agg.withColumn("budget", budget)
            .withColumn("budget_utilization",
                        round_ratio(F.abs(spend_c), F.when(budget_c == 0, F.lit(100)).otherwise(budget_c))))


FLAG_NAMES = (("spike", "spike_anomaly"), ("budget", "budget_anomaly"), ("other", "other_anomaly"))


def anomaly_messages(scored: DataFrame) -> DataFrame:
    """One sentence per raised flag, naming the category and the day or the month."""
    day = F.date_format("date", "yyyy-MM-dd")
    msgs = F.array(
        F.when(F.col("spike_anomaly"), F.struct(F.lit("spike").alias("flag"),
               F.format_string("Spike anomaly detected in %s on %s", F.col("category"), day).alias("message"))),
        F.when(F.col("budget_anomaly"), F.struct(F.lit("budget").alias("flag"),
               F.format_string("Budget exceeded in %s for %s", F.col("category"),
                               month_name(F.col("date"))).alias("message"))),
        F.when(F.col("other_anomaly"), F.struct(F.lit("other").alias("flag"),
               F.format_string("Other anomaly in %s on %s", F.col("category"), day).alias("message"))),
    )
    return (scored.select("account_id", "date", "merchant_clean", "amount",
                          F.explode(F.array_compact(msgs)).alias("m"))
            .select("account_id", "date", "merchant_clean", "amount", "m.flag", "m.message"))
