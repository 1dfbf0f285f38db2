"""Statement ingest: all-string statement lines to raw signed transactions, with a quarantine.

Every line lands in exactly one place: the raw transaction table when its date
parses, otherwise the quarantine with a reason.  Header lines exported as data
are ordinary lines that fail the date rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.functions.dates import parse_statement_date
from spendflow.functions.numeric import MONEY, parse_money, strip

HEADER_WORDS = ("Date", "Description", "Debit", "Credit")


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``_date`` (parsed) and ``amount`` = credit - debit, unreadable parts counted as 0."""
    amount = (F.coalesce(parse_money(F.col("credit")), F.lit(0).cast(MONEY))
              - F.coalesce(parse_money(F.col("debit")), F.lit(0).cast(MONEY))).cast(MONEY)
    return lines.withColumn("_date", parse_statement_date(F.col("date"))).withColumn("amount", amount)


def raw_transactions(lines: DataFrame) -> DataFrame:
    """One row per line whose date parses: line_id, account_id, date, merchant, amount."""
    p = with_parsed(lines)
    return p.filter(F.col("_date").isNotNull()).select(
        "line_id", "account_id", F.col("_date").alias("date"), "merchant", "amount"
    )


def reject_reason() -> F.Column:
    d, m, de, cr = (F.col(c) for c in ("date", "merchant", "debit", "credit"))
    is_header = (d == HEADER_WORDS[0]) & (m == HEADER_WORDS[1]) & (de == HEADER_WORDS[2]) & (cr == HEADER_WORDS[3])
    return (F.when(F.coalesce(is_header, F.lit(False)), F.lit("header"))
             .when(d.isNull() | (strip(d) == ""), F.lit("missing_date"))
             .otherwise(F.lit("bad_date")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines whose date fails, with file, line number and reason."""
    p = with_parsed(lines)
    return p.filter(F.col("_date").isNull()).select(
        "line_id", "account_id", "file_name", "row_no", reject_reason().alias("reason")
    )
