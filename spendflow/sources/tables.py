"""Declared schemas and readers of the landed input tables and the small settings tables.

Fact tables are read with declared schemas, so a drifting file fails loudly and
parquet can prune columns and push filters.  The three settings tables (keyword
rules, budgets, spend events) are tiny and fixed; they are collected through a
row-count guard and turned into literal expressions, which keeps every lookup
inside whole-stage codegen with no join at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATEMENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("debit", T.StringType()),
    T.StructField("credit", T.StringType()),
    T.StructField("card_no", T.StringType()),
])

# The statement CSV export: five positional all-string columns.
STATEMENT_CSV = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("debit", T.StringType()),
    T.StructField("credit", T.StringType()),
    T.StructField("card_no", T.StringType()),
])

ALERT_MESSAGES = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("html", T.StringType()),
])

ANOMALY_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("is_anomaly", T.BooleanType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("reviewer", T.StringType()),
])

SUMMARY_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reply_text", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("category", T.StringType()),
])

CATEGORY_BUDGETS = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("budget", T.DecimalType(18, 2)),
])

SPEND_EVENTS = T.StructType([
    T.StructField("holiday", T.StringType()),
    T.StructField("ds", T.DateType()),
    T.StructField("lower_window", T.IntegerType()),
    T.StructField("upper_window", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SCHEMAS = {
    "statement_lines": STATEMENT_LINES,
    "alert_messages": ALERT_MESSAGES,
    "anomaly_reviews": ANOMALY_REVIEWS,
    "summary_replies": SUMMARY_REPLIES,
    "category_rules": CATEGORY_RULES,
    "category_budgets": CATEGORY_BUDGETS,
    "spend_events": SPEND_EVENTS,
    "embeddings": EMBEDDINGS,
}

# Settings tables larger than this are refused rather than collected.
MAX_SETTINGS_ROWS = 10_000

# Keyword rules up to this number become one expression; more are joined as a table.
MAX_RULES = 500


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema."""
    path = os.path.join(base_dir, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_statement_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read statement CSV exports with the five declared string columns; parse errors fail."""
    return (
        spark.read.schema(STATEMENT_CSV)
        .option("header", header)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_month_chunk_files(spark: SparkSession, folder: str, row_schema: T.StructType) -> DataFrame:
    """Read month-chunk files (one JSON array of rows per ``yyyy-MM.json``) with the month from the file name."""
    df = spark.read.schema(row_schema).option("multiLine", True).json(folder)
    name = F.col("_metadata.file_name")
    return df.withColumn("month", F.regexp_extract(name, r"([0-9]{4}-[0-9]{2})\.json$", 1))


def collect_small(df: DataFrame, max_rows: int = MAX_SETTINGS_ROWS) -> list:
    """Collect a settings table, refusing one with more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"settings table has more than {max_rows} rows; refusing to collect it")
    return rows


def settings(spark: SparkSession, base_dir: str, name: str):
    """A settings table as it is now."""
    loader = {"category_rules": load_rules, "category_budgets": load_budgets, "spend_events": load_events}[name]
    return loader(read_table(spark, base_dir, name))


def load_rules(rules: DataFrame, max_rows: int = MAX_RULES) -> list[tuple[int, str, str]] | DataFrame:
    """Keyword rules as (priority, keyword, category), priority order; more than ``max_rows`` stay a table."""
    rules = rules.select("priority", "keyword", "category")
    rows = rules.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return rules
    return sorted(((r.priority, r.keyword, r.category) for r in rows), key=lambda t: t[0])


def load_budgets(budgets: DataFrame) -> dict:
    """Category to monthly budget (Decimal)."""
    return {r.category: r.budget for r in collect_small(budgets.select("category", "budget"))}


def load_events(events: DataFrame) -> list[tuple[str, object, int, int]]:
    """Spend events as (holiday, ds, lower_window, upper_window)."""
    rows = collect_small(events.select("holiday", "ds", "lower_window", "upper_window"))
    return [(r.holiday, r.ds, r.lower_window, r.upper_window) for r in rows]
