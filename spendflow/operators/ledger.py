"""The ledger: cleaned merchant names and ordered keyword categories on raw transactions,
and the small reports read straight off it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.merchant import DEFAULT_CATEGORY, categorize, clean_merchant
from spendflow.operators.keyword_rules import first_rules

Rules = Sequence[tuple[int, str, str]] | DataFrame  # (priority, keyword, category)

HISTORICAL = "historical"
NEW = "new"
TXN_KEY = ("account_id", "date", "merchant_clean", "amount")


def with_clean_merchant(df: DataFrame, merchant_col: str = "merchant") -> DataFrame:
    return df.withColumn("merchant_clean", clean_merchant(F.col(merchant_col)))


def with_category(df: DataFrame, rules: Rules, with_priority: bool = False) -> DataFrame:
    """Add the category of the first rule, by priority, whose keyword is part of ``merchant_clean``.

    A list of rules becomes one expression; a table of any size is joined.
    """
    if isinstance(rules, DataFrame):
        found = first_rules(df, rules).select("merchant_clean", F.struct("priority", "category").alias("_rule"))
        df = df.join(found, "merchant_clean", "left").select(*df.columns, "_rule")
        category, priority = F.coalesce("_rule.category", F.lit(DEFAULT_CATEGORY)), F.col("_rule.priority")
    else:
        category, priority = categorize(F.col("merchant_clean"), rules)
    out = df.withColumn("category", category)
    out = out.withColumn("priority", priority) if with_priority else out
    return out.drop("_rule")


def merchant_categories(cleaned: DataFrame, rules: Rules) -> DataFrame:
    """One row per distinct non-null cleaned merchant with its category and winning priority."""
    distinct = cleaned.select("merchant_clean").filter(F.col("merchant_clean").isNotNull()).distinct()
    return with_category(distinct, rules, with_priority=True).select("merchant_clean", "category", "priority")


def build_ledger(raw: DataFrame, rules: Rules) -> DataFrame:
    """Raw transactions to ledger rows: merchant_clean, category and source 'historical'."""
    out = with_category(with_clean_merchant(raw), rules)
    return out.select(
        "line_id", "account_id", "date", "merchant_clean", "amount", "category",
        F.lit(HISTORICAL).alias("source"),
    )


def category_counts(ledger: DataFrame) -> DataFrame:
    """Transactions per account and category, largest count first."""
    counts = ledger.groupBy("account_id", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "account_id", "category")


def recent_transactions(ledger: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest rows per account by (date, line_id); rank 1 is the latest.

    A row-number filter becomes a per-partition top-k before the shuffle, so a
    large account sends only ``n`` rows per map task.
    """
    w = Window.partitionBy("account_id").orderBy(F.col("date").desc(), F.col("line_id").desc())
    return (ledger.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("account_id", F.col("rank").cast("int"), "line_id", "date", "merchant_clean", "amount"))


def fingerprint(df: DataFrame) -> F.Column:
    """A text fingerprint equal exactly when account, date, lower(trim(merchant)) and cents are equal.

    Fields are length-prefixed before hashing so no two different keys can
    concatenate alike; a NULL merchant is encoded apart from every string.
    """
    merchant = F.lower(F.trim(F.col("merchant_clean")))
    merch_enc = F.when(merchant.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("S"), F.length(merchant).cast("string"), F.lit(":"), merchant))
    payload = F.concat_ws(
        "|",
        F.col("account_id").cast("string"),
        F.coalesce(F.col("date").cast("string"), F.lit("N")),
        merch_enc,
        F.coalesce((F.col("amount") * 100).cast("bigint").cast("string"), F.lit("N")),
    )
    return F.sha2(payload, 256)


def key_collisions(lines: DataFrame) -> DataFrame:
    """Transaction keys held by two or more lines of the ledger, with their line count and ``file_name`` count."""
    return (lines.groupBy(*TXN_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("file_name").alias("files"),
                 F.sort_array(F.collect_list("line_id")).alias("line_ids"))
            .filter(F.col("rows") >= 2))


def train_test_split(ledger: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Repeatable split of the ledger's lines (see ``is_test_line``)."""
    return ledger.select("line_id", "account_id", is_test_line(seed, test_share).alias("is_test"))


def is_test_line(seed: int = 42, test_share: float = 0.2) -> Column:
    """Whether a line is held out: a pure function of (seed, line_id) through a 64-bit hash."""
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col("line_id")), F.lit(10_000))
    return bucket < int(test_share * 10_000)


def export_records(ledger: DataFrame) -> DataFrame:
    """One JSON record per row: date as yyyy-MM-dd, exact amount, null merchant kept as null."""
    rec = F.to_json(
        F.struct(
            F.date_format("date", "yyyy-MM-dd").alias("date"),
            F.col("merchant_clean"),
            F.col("amount"),
            F.col("category"),
            F.col("source"),
        ),
        {"ignoreNullFields": "false"},
    )
    return ledger.select("line_id", "account_id", rec.alias("record"))
