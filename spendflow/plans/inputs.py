"""Shared inputs of the jobs: landed tables, settings, the ledger and the scored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.operators import ingest, ledger as ledger_ops
from spendflow.sources.tables import read_table, settings


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statement_lines")


def size(spark: SparkSession, base_dir: str) -> int:
    """Statement lines and mails together, read off the files' footers: about the rows of the merged ledger."""
    return lines(spark, base_dir).count() + read_table(spark, base_dir, "alert_messages").count()


def rules(spark: SparkSession, base_dir: str) -> ledger_ops.Rules:
    return settings(spark, base_dir, "category_rules")


def budgets(spark: SparkSession, base_dir: str) -> dict:
    return settings(spark, base_dir, "category_budgets")


def events(spark: SparkSession, base_dir: str) -> list:
    return settings(spark, base_dir, "spend_events")


def raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.raw_transactions(lines(spark, base_dir))


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows built from the statement lines and keyword rules."""
    return ledger_ops.build_ledger(raw(spark, base_dir), rules(spark, base_dir))
