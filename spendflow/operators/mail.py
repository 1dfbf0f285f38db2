"""Bank alert mail to transactions: sender filter, body choice, extraction, keep-first master.

Extraction keeps the first match of the alert pattern; mail that passes the
sender filter but yields nothing is listed with a reason.  The mail table may
hold exact copies (same uid and landed_at); they collapse once the long bodies
have been read, so only short rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.functions import mail as M
from spendflow.functions.dates import local_day
from spendflow.operators.ledger import TXN_KEY, Rules, with_category, with_clean_merchant

MESSAGE_KEY = ("uid", "landed_at")


def distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per (uid, landed_at); rows sharing both are copies."""
    return rows.dropDuplicates(list(MESSAGE_KEY))


def bank_mail(mail: DataFrame, sender: str = M.DEFAULT_SENDER) -> DataFrame:
    """Messages from the bank, copies included, with ``body``: chosen, HTML converted, space collapsed.

    Store the result when both the matched and the unmatched part are wanted;
    the bodies are then converted once.
    """
    return mail.filter(M.sender_matches(F.col("sender"), sender)).select(
        "uid", "landed_at", "account_id", "sent_at", "utc_offset_minutes",
        M.alert_body_text(F.col("text"), F.col("html")).alias("body"))


def html_bodies(mail: DataFrame) -> DataFrame:
    """Plain text of every non-empty HTML body."""
    msgs = mail.filter(F.length("html") > 0)
    return distinct_messages(msgs.select("uid", "landed_at", M.html_to_text(F.col("html")).alias("text_out")))


def extract_alerts(mail: DataFrame, sender: str = M.DEFAULT_SENDER) -> DataFrame:
    """Matched alerts: uid, landed_at, account_id, local date, merchant (original case) and negated amount."""
    return matched(bank_mail(mail, sender))


def matched(bank: DataFrame) -> DataFrame:
    """``extract_alerts`` for the rows of ``bank_mail``."""
    return distinct_messages(alert_rows(bank))


def alert_rows(bank: DataFrame) -> DataFrame:
    """``matched`` with copies of a message still in it, row by row as a stream needs it."""
    return bank.filter(M.alert_matches(F.col("body"))).select(
        "uid", "landed_at", "account_id",
        local_day(F.col("sent_at"), F.col("utc_offset_minutes")).alias("date"),
        M.alert_merchant(F.col("body")).alias("merchant"),
        M.alert_amount(F.col("body")).alias("amount"),
    )


def unmatched_alerts(mail: DataFrame, sender: str = M.DEFAULT_SENDER) -> DataFrame:
    """Bank mail with no body or no pattern match, with the collapsed body."""
    return unmatched(bank_mail(mail, sender))


def unmatched(bank: DataFrame) -> DataFrame:
    """``unmatched_alerts`` for the rows of ``bank_mail``."""
    reason = F.when(F.col("body").isNull(), F.lit("no_body")).when(~M.alert_matches(F.col("body")), F.lit("no_match"))
    return distinct_messages(bank.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                             .select("uid", "landed_at", "account_id", "reason", "body"))


def alert_transactions(mail: DataFrame, rules: Rules,
                       sender: str = M.DEFAULT_SENDER) -> DataFrame:
    """Categorised alert transactions, one per matched message (no key dedup yet)."""
    return categorised(extract_alerts(mail, sender), rules)


def categorised(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Matched alerts with cleaned merchant and category."""
    x = with_category(with_clean_merchant(alerts), rules)
    return x.select("account_id", "date", "merchant_clean", "amount", "category", "uid", "landed_at")


def keep_first(rows: DataFrame, key: Sequence[str] = TXN_KEY) -> DataFrame:
    """Per key, the row first in (landed_at, uid) order.

    ``min_by`` is combined map-side, so a key repeated many times costs one
    partial row per task, not a shuffle of all its copies.
    """
    payload = [c for c in rows.columns if c not in key]
    order = F.struct("landed_at", "uid")
    kept = rows.groupBy(*key).agg(F.min_by(F.struct(*payload), order).alias("_kept"))
    return kept.select(*key, *[F.col(f"_kept.{c}").alias(c) for c in payload])


def mail_master(mail: DataFrame, rules: Rules, sender: str = M.DEFAULT_SENDER) -> DataFrame:
    """The mail master: categorised alert transactions, first mail per transaction key."""
    return keep_first(alert_transactions(mail, rules, sender))


def merge_into_master(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add incoming master rows to a stored master; a key already stored keeps the stored row."""
    s = stored.withColumn("_side", F.lit(0))
    i = incoming.withColumn("_side", F.lit(1))
    both = s.unionByName(i)
    payload = [c for c in both.columns if c not in TXN_KEY and c != "_side"]
    kept = both.groupBy(*TXN_KEY).agg(
        F.min_by(F.struct(*payload), F.struct("_side", "landed_at", "uid")).alias("_kept"))
    return kept.select(*TXN_KEY, *[F.col(f"_kept.{c}").alias(c) for c in payload])
