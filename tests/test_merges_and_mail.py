"""Keep-first and keep-last merges, the mail master and the anomaly log."""

import datetime as dt
from decimal import Decimal

from spendflow.operators import mail as MO
from spendflow.operators import merge as MG
from spendflow.operators.ledger import TXN_KEY
from spendflow.operators.mail_store import update_master

HIST = "line_id long, account_id long, date date, merchant_clean string, amount decimal(18,2), category string"
INC = ("account_id long, date date, merchant_clean string, amount decimal(18,2), category string, "
       "uid string, landed_at timestamp")
MAIL = ("uid string, account_id long, sender string, sent_at timestamp, utc_offset_minutes int, "
        "landed_at timestamp, subject string, text string, html string")
D = dt.date(2024, 5, 3)
T = dt.datetime(2024, 5, 3, 12, 0)


def test_merge_keeps_last_and_dedups_history(spark):
    hist = spark.createDataFrame([
        (1, 1, D, "SHOP", Decimal("-5.00"), "Other"),
        (7, 1, D, "SHOP", Decimal("-5.00"), "Other"),
        (3, 1, D, None, Decimal("-2.00"), "Other"),
        (4, 1, D, None, Decimal("-2.00"), "Other"),
        (5, 1, D, "CAFE", Decimal("-3.00"), "Food"),
    ], HIST)
    inc = spark.createDataFrame([(1, D, "CAFE", Decimal("-3.00"), "Food", "u1", T)], INC)
    out = {(r.merchant_clean, r.amount): r for r in MG.merge_ledger(hist, inc).collect()}
    assert len(out) == 3
    assert out[("SHOP", Decimal("-5.00"))].line_id == 7
    assert out[(None, Decimal("-2.00"))].line_id == 4
    cafe = out[("CAFE", Decimal("-3.00"))]
    assert cafe.source == "new" and cafe.uid == "u1" and cafe.line_id is None


def test_merge_is_idempotent(spark):
    hist = spark.createDataFrame([(1, 1, D, "A", Decimal("-1.00"), "Other"), (2, 1, D, "B", Decimal("-1.00"), "Other")], HIST)
    inc = spark.createDataFrame([(1, D, "A", Decimal("-1.00"), "Other", "u1", T)], INC)
    once = MG.merge_ledger(hist, inc)
    twice = MG.merge_ledger(once, inc)
    cols = list(MG.MERGED_COLUMNS)
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())


def test_master_keeps_first_mail(spark):
    # Made-up alert mails and senders for the test.
    rows = [
        ("u2", 1, "alerts@northbank.example", T, 0, dt.datetime(2024, 5, 3, 12, 5), "s",
         "purchase for $4.00 at CAFE ROYAL on your card.", None),
        ("u1", 1, "Northbank Alerts <ALERTS@NORTHBANK.EXAMPLE>", T, 0, dt.datetime(2024, 5, 3, 12, 1), "s",
         "purchase for $4.00 at CAFE ROYAL on your card.", None),
        ("u1", 1, "Northbank Alerts <ALERTS@NORTHBANK.EXAMPLE>", T, 0, dt.datetime(2024, 5, 3, 12, 1), "s",
         "purchase for $4.00 at CAFE ROYAL on your card.", None),
        ("u3", 1, "offers@deals.example", T, 0, T, "s", "deal of $4.00 at CAFE ROYAL.", None),
        ("u4", 1, "alerts@northbank.example", T, 0, T, "s", "", ""),
        ("u5", 1, "alerts@northbank.example", T, 0, T, "s", "Your statement is ready", None),
    ]
    mail = spark.createDataFrame(rows, MAIL)
    master = MO.mail_master(mail, [(1, "CAFE", "Food")]).collect()
    assert [(r.uid, r.category, r.amount) for r in master] == [("u1", "Food", Decimal("-4.00"))]
    unmatched = sorted((r.uid, r.reason) for r in MO.unmatched_alerts(mail).collect())
    assert unmatched == [("u4", "no_body"), ("u5", "no_match")]


def test_stored_master_row_wins(spark):
    stored = spark.createDataFrame([(1, D, "A", Decimal("-1.00"), "Other", "old", T)], INC)
    incoming = spark.createDataFrame([(1, D, "A", Decimal("-1.00"), "Other", "new", dt.datetime(2020, 1, 1))], INC)
    got = MO.merge_into_master(stored, incoming).collect()
    assert [r.uid for r in got] == ["old"]


def test_anomaly_log_latest_wins_and_is_idempotent(spark):
    cols = ("account_id long, date date, merchant_clean string, amount decimal(18,2), category string, "
            "spike_anomaly boolean, budget_anomaly boolean, other_anomaly boolean, landed_at timestamp, uid string")
    log = spark.createDataFrame([(1, D, "A", Decimal("-1.00"), "Food", False, True, False, T, "u0")], cols)
    new = spark.createDataFrame([(1, D, "A", Decimal("-1.00"), "Food", False, False, True, T, "u1")], cols)
    key = [*TXN_KEY, "category"]
    once = MG.update_log(log, new, key)
    twice = MG.update_log(once, new, key)
    r = once.collect()
    assert len(r) == 1 and r[0].other_anomaly and not r[0].budget_anomaly
    assert sorted(once.collect()) == sorted(twice.collect())


def test_master_is_kept_between_runs(spark, scratch):
    # Made-up alert mails for the test.
    def message(uid, minute, text):
        return (uid, 1, "alerts@northbank.example", T, 0, dt.datetime(2024, 5, 3, 12, minute), "s", text, None)

    def run(*rows):
        master = update_master(spark.createDataFrame(list(rows), MAIL), [(1, "CAFE", "Food")], f"{scratch}/master")
        return sorted((r.uid, r.category, r.amount, r.source) for r in master.collect())

    cafe = message("u2", 5, "purchase for $4.00 at CAFE ROYAL on your card.")
    earlier_copy = message("u1", 1, "purchase for $4.00 at CAFE ROYAL on your card.")
    shop = message("u3", 9, "purchase for $7.50 at SHOP on your card.")
    notice = message("u4", 9, "Your statement is ready")

    assert run(notice) == []
    assert run(cafe) == [("u2", "Food", Decimal("-4.00"), "new")]
    assert run(notice) == [("u2", "Food", Decimal("-4.00"), "new")]
    both = [("u2", "Food", Decimal("-4.00"), "historical"), ("u3", "Other", Decimal("-7.50"), "new")]
    assert run(earlier_copy, cafe, shop, shop, notice) == both
    assert [r[3] for r in run(earlier_copy, cafe, shop)] == ["historical", "historical"]
    assert [r.uid for r in spark.read.parquet(f"{scratch}/master/quarantine").collect()] == ["u4"]
