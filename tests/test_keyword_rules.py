"""Keyword rules joined as a table, against the same rules as one expression and as a plain loop."""

import random

from spendflow.operators.ledger import with_category
from spendflow.sources.tables import load_rules

RULES = "priority int, keyword string, category string"


def names(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "priority int, merchant_clean string")


def test_table_equals_expression(spark):
    rules = [(4, "AW", "Food"), (2, "MARKET", "Grocery"), (3, "CAW MARKET", "Other"), (7, "AW", "trip"), (5, "Z", "Bills"),
             (6, "PIZZA PLACE", "Food"), (1, "NEVER SEEN", "trip")]
    rows = names(spark, ["CAW MARKET", "LAWN", "A", "", None, "PIZZA PLACE", "PIZZA", "AW", "AW", "NOTHING", "MARKE T"])
    for extra in ([], [(9, "", "cashback")], [(0, "", "cashback")]):
        listed = with_category(rows, rules + extra, with_priority=True)
        joined = with_category(rows, spark.createDataFrame(rules + extra + [(0, None, "trip")], RULES), with_priority=True)
        assert joined.columns == listed.columns
        key = lambda r: (str(r.merchant_clean), str(r.priority))
        assert sorted(joined.collect(), key=key) == sorted(listed.collect(), key=key)


def test_a_hundred_thousand_rules(spark):
    draw = random.Random(4)
    syllables = [a + b for a in "BCDFGKLMNPRST" for b in "AEIOU"]
    word = lambda n: "".join(draw.choices(syllables, k=n))
    rules = [(i, word(3), f"C{i % 90}") for i in range(100_000)]
    draw.shuffle(rules)
    merchants = [f"{word(4)} {word(3)}" for _ in range(300)]
    table = load_rules(spark.createDataFrame(rules, RULES))  # too many for one expression: stays a table
    found = {r.merchant_clean: r.category for r in with_category(names(spark, merchants), table).collect()}
    ordered = sorted(rules)
    for m in merchants:
        assert found[m] == next((c for _, k, c in ordered if k in m), "Other")
