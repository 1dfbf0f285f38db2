"""Changed rules, month search and the model of analyst verdicts, on made-up transactions."""

import datetime as dt
import json
from decimal import Decimal

from spendflow.operators import anomalies as A
from spendflow.operators import features as FE
from spendflow.operators.ledger import build_ledger
from spendflow.operators.month_search import search_months, store_month_index
from spendflow.operators.rule_backfill import apply_rules, store_history

RULES = [(1, "CAFE", "Food"), (2, "CAFE BOOKS", "Books")]
REVERSED = [(-p, word, category) for p, word, category in RULES]
BUDGETS = {"Food": Decimal("50.00"), "Books": Decimal("500.00")}
CHANGE = ["line_id", "old_category", "new_category", "old_anomaly", "new_anomaly"]


def test_changed_rules_score_history_again(spark, scratch):
    day = dt.date(2025, 3, 1)
    raw = spark.createDataFrame(
        [(1, 1, day, "CAFE BOOKS", Decimal("-40.00")), (2, 1, day, "CAFE", Decimal("-20.00")),
         (3, 1, day, None, Decimal("5.00")), (4, 1, day, "CAFE", Decimal("-1.00")), (5, 2, day, "CAFE", Decimal("-90.00"))],
        "line_id long, account_id long, date date, merchant string, amount decimal(18,2)")
    path = f"{scratch}/history"
    store_history(build_ledger(raw, RULES), BUDGETS, path)
    changed = apply_rules(spark, path, REVERSED, BUDGETS).select(*CHANGE).orderBy("line_id").collect()
    # Food of account 1 falls from 61 to 21 against a budget of 50, which clears lines 2 and 4 too.
    assert [tuple(r) for r in changed] == [
        (1, "Food", "Books", True, False), (2, "Food", "Food", True, False), (4, "Food", "Food", True, False)]

    fresh = A.detect_anomalies(FE.create_features(build_ledger(raw, REVERSED), BUDGETS, order="arrival"))
    columns = ["line_id", "category", "monthly_spend_category", "z_score", "any_anomaly"]
    stored = spark.read.parquet(path).select(*columns)
    assert sorted(stored.collect()) == sorted(fresh.select(*columns).collect())
    assert apply_rules(spark, path, REVERSED, BUDGETS).count() == 0
    assert spark.read.parquet(path).count() == 5

    back = apply_rules(spark, path, RULES, BUDGETS).select(*CHANGE).orderBy("line_id").collect()
    assert [(r[0], r[2], r[1], r[4], r[3]) for r in back] == [tuple(r) for r in changed]


def test_month_search_finds_merchant_beside_amount(spark, scratch):
    def doc(*rows):
        return json.dumps([{"date": "2025-01-01", "merchant_clean": m, "amount": a, "category": "Food"} for m, a in rows])

    documents = spark.createDataFrame(
        [(1, "2025-01", doc(("MAPLE BURGER", -38.16), ("RIVER GYM", -20.5))),
         (1, "2025-02", doc(("MAPLE BURGER", -20.5), ("RIVER GYM", -38.16))),
         (1, "2025-03", doc((None, -7.25))), (2, "2025-04", doc(("MAPLE BURGER", -38.16)))],
        "account_id long, month string, doc string")
    store_month_index(documents, scratch)
    asked = [(1, "Maple burger 38.16", "2025-01"), (1, "river gym 38.16", "2025-02"), (1, "7.25", "2025-03"),
             (1, "unheard of", "2025-03"), (1, "", "2025-03"), (2, "river gym 38.16", "2025-04"), (3, "7.25", None)]
    questions = spark.createDataFrame([a[:2] for a in asked + asked[:1]], "account_id long, question string")
    assert sorted(map(str, search_months(spark, scratch, questions).collect())) == sorted(
        f"Row(account_id={a}, question={q!r}, found_month={m!r})" for a, q, m in asked)
