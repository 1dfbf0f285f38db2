"""Ledger merges on the transaction key, keeping the last copy in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.operators.ledger import HISTORICAL, NEW, TXN_KEY
from spendflow.operators.partitions import spread

MERGED_COLUMNS = ("account_id", "date", "merchant_clean", "amount", "category", "source", "line_id", "uid")


def arrival_order() -> F.Column:
    """History by line_id, then incoming rows by (landed_at, uid)."""
    return F.struct(F.when(F.col("line_id").isNull(), 1).otherwise(0), "line_id", "landed_at", "uid")


def keep_last(rows: DataFrame, key: Sequence[str], order: F.Column, size: int = 0) -> DataFrame:
    """Per key, the row last in ``order``.

    With their number given as ``size``, many rows are dealt out by key first.  Combining
    them before the shuffle would sort every input file for the few keys that repeat.
    """
    payload = [c for c in rows.columns if c not in key]
    kept = spread(rows, size, *key).groupBy(*key).agg(F.max_by(F.struct(*payload), order).alias("_kept"))
    return kept.select(*key, *[F.col(f"_kept.{c}").alias(c) for c in payload])


def merge_ledger(history: DataFrame, incoming: DataFrame | None, size: int = 0) -> DataFrame:
    """Union ledger history and incoming alert rows; per key keep the last in arrival order.

    An incoming row replaces matching history, and repeated history keeps its
    largest line_id.  NULL merchant names group together.  Idempotent: merging the
    result again with the same incoming rows changes nothing.  ``size`` is about how
    many rows both have (see ``keep_last``).
    """
    h = history.select(
        "account_id", "date", "merchant_clean", "amount", "category",
        F.coalesce(F.col("source"), F.lit(HISTORICAL)).alias("source") if "source" in history.columns
        else F.lit(HISTORICAL).alias("source"),
        "line_id",
        (F.col("uid") if "uid" in history.columns else F.lit(None).cast("string")).alias("uid"),
        (F.col("landed_at") if "landed_at" in history.columns else F.lit(None).cast("timestamp")).alias("landed_at"),
    )
    if incoming is None:
        return keep_last(h, TXN_KEY, arrival_order(), size)
    i = incoming.select(
        "account_id", "date", "merchant_clean", "amount", "category",
        F.lit(NEW).alias("source"), F.lit(None).cast("bigint").alias("line_id"), "uid", "landed_at",
    )
    both = h.unionByName(i)
    return keep_last(both, TXN_KEY, arrival_order(), size)


def update_log(log: DataFrame | None, new_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Append rows to a log and keep the latest per key (log rows before new rows)."""
    new = new_rows.withColumn("_gen", F.lit(1))
    both = new if log is None else log.withColumn("_gen", F.lit(0)).unionByName(new, allowMissingColumns=True)
    order = F.struct("_gen", "landed_at", "uid") if "landed_at" in both.columns else F.struct("_gen", "uid")
    return keep_last(both, key, order).drop("_gen")


def statement_alert_pairs(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Alert transactions and statement lines that are one purchase spelt two ways.

    The exact transaction key misses these: the alert names the merchant without
    its city, the statement with it.  A pair has the same account, day and amount,
    and the statement's cleaned merchant is the alert's followed by more words.
    Statement copies are first collapsed per (account, day, amount, merchant) with
    a map-side-combined aggregate, so a key repeated many times joins as one row.
    """
    lines = (ledger.groupBy("account_id", "date", "amount", "merchant_clean")
             .agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("statement_copies"))
             .withColumnRenamed("merchant_clean", "statement_merchant"))
    alerts = master.select("account_id", "date", "amount", F.col("merchant_clean").alias("alert_merchant"), "uid")
    pairs = alerts.join(lines, ["account_id", "date", "amount"])
    match = (F.length("alert_merchant") > 0) & F.col("statement_merchant").startswith(
        F.concat(F.col("alert_merchant"), F.lit(" ")))
    return pairs.filter(match).select("account_id", "date", "amount", "alert_merchant", "statement_merchant",
                                      "uid", "line_id", "statement_copies")
