"""Run reports over the scored ledger: counts per month, billing-cycle spend, run bookkeeping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendflow.functions.dates import cycle_start
from spendflow.operators.ledger import HISTORICAL, NEW


def monthly_anomaly_counts(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("account_id", "month").agg(
        F.count("amount").alias("total_transactions"),
        F.count_if(F.col("any_anomaly")).alias("anomalies"))
    return counts.withColumn("normal", F.col("total_transactions") - F.col("anomalies"))


def cycle_spend(ledger: DataFrame, cycle_day: int = 15) -> DataFrame:
    return (ledger.withColumn("cycle_start", cycle_start(F.col("date"), cycle_day))
            .groupBy("account_id", "cycle_start", "category")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("spend")))


def flagged_cycle_spend(scored: DataFrame, cycle_day: int = 15) -> DataFrame:
    return (scored.filter(F.col("any_anomaly"))
            .withColumn("cycle_start", cycle_start(F.col("date"), cycle_day))
            .groupBy("account_id", "cycle_start", "category")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("spend"), F.count(F.lit(1)).alias("flagged")))


def new_anomalies(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("any_anomaly") & (F.col("source") == NEW)).select(
        "account_id", "date", "merchant_clean", "amount", "category", "uid",
        "spike_anomaly", "budget_anomaly", "other_anomaly")


def run_counts(scored: DataFrame) -> DataFrame:
    """One row of bookkeeping counts; a single global aggregate."""
    is_new = F.col("source") == NEW
    return scored.agg(
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.count_if(is_new).alias("new_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_new & F.col("any_anomaly")).alias("flagged_new"),
        F.count_if(F.col("any_anomaly")).alias("flagged_total"),
    )


def write_counted(scored: DataFrame, write: Callable[[DataFrame], None]) -> DataFrame:
    """Write scored rows and return their ``run_counts``, taken while they are written.

    Pass stored rows: then each is written by one task and counted once, also when tasks are repeated.
    """
    is_new, flagged = F.col("source") == NEW, F.col("any_anomaly")
    seen = Observation()
    write(scored.observe(seen, F.count_if(is_new).alias("new_rows"), F.count(F.lit(1)).alias("total_rows"),
                         F.count_if(is_new & flagged).alias("flagged_new"), F.count_if(flagged).alias("flagged_total")))
    n = seen.get
    sources = [HISTORICAL] * (n["total_rows"] > n["new_rows"]) + [NEW] * (n["new_rows"] > 0)
    return scored.sparkSession.createDataFrame(
        [(sources, n["new_rows"], n["total_rows"], n["flagged_new"], n["flagged_total"])],
        "sources array<string>, new_rows long, total_rows long, flagged_new long, flagged_total long")
