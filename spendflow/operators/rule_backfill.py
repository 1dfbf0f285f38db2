"""A changed keyword rule table applied to the whole stored, scored history.

The scored ledger is stored in account buckets.  New rules touch only accounts in
which some row changes category: they are scored again, because one moved row can
change the flags of its whole month.  Only buckets with such accounts are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators.anomalies import FLAG_COLUMNS, detect_anomalies
from spendflow.operators.features import FEATURE_COLUMNS, create_features
from spendflow.operators.ledger import Rules, with_category
from spendflow.operators.partitions import few
from spendflow.sources.sinks import write_dynamic_partitions

LEDGER_COLUMNS = ("line_id", "account_id", "date", "merchant_clean", "amount", "category", "source")
STORE_COLUMNS = (*LEDGER_COLUMNS, *FEATURE_COLUMNS, *FLAG_COLUMNS, "bucket")
BUCKETS = 64


def _score(ledger: DataFrame, budgets: Mapping[str, Decimal]) -> DataFrame:
    return detect_anomalies(create_features(ledger, budgets, order="arrival"))


def _write(rows: DataFrame, path: str) -> None:
    """Rebalancing gathers a bucket into few files and still splits one that a busy account fills."""
    write_dynamic_partitions(rows.select(*STORE_COLUMNS).hint("rebalance", F.col("bucket")), path, ["bucket"])


def store_history(ledger: DataFrame, budgets: Mapping[str, Decimal], path: str, buckets: int = BUCKETS) -> None:
    """Score a statement ledger and store it at ``path``."""
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(buckets)).cast("int")
    _write(_score(ledger.select(*LEDGER_COLUMNS), budgets).withColumn("bucket", bucket), path)


def apply_rules(spark: SparkSession, path: str, rules: Rules,
                budgets: Mapping[str, Decimal]) -> DataFrame:
    """Bring the history at ``path`` to new rules; return the rows whose category or anomaly flag changed.

    A null merchant, or one that no rule matches, is ``Other``.  Applying the same
    rules again changes nothing and writes nothing.
    """
    stored = spark.read.parquet(path)
    ledger = with_category(stored.select(*LEDGER_COLUMNS, "bucket", F.col("any_anomaly").alias("old_anomaly"))
                           .withColumnRenamed("category", "old_category"), rules)
    moved = (ledger.filter(~F.col("category").eqNullSafe(F.col("old_category")))
             .select("account_id", "bucket").distinct().checkpoint(eager=True))
    buckets = [r.bucket for r in moved.select("bucket").distinct().collect()]

    accounts = few(moved.select("account_id"))
    rescored = _score(ledger.join(accounts, "account_id", "left_semi"), budgets)
    untouched = (stored.filter(F.col("bucket").isin(buckets)).join(accounts, "account_id", "left_anti")
                 .withColumn("old_category", F.col("category")).withColumn("old_anomaly", F.col("any_anomaly")))
    columns = [*STORE_COLUMNS, "old_category", "old_anomaly"]
    rewritten = rescored.select(*columns).unionByName(untouched.select(*columns)).checkpoint(eager=True)
    if buckets:
        _write(rewritten, path)
    changed = (F.col("category") != F.col("old_category")) | (F.col("any_anomaly") != F.col("old_anomaly"))
    return rewritten.filter(changed).select(
        "line_id", "account_id", "old_category", F.col("category").alias("new_category"),
        "old_anomaly", F.col("any_anomaly").alias("new_anomaly"))
