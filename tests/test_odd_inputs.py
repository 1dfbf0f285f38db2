"""Inputs that are rare but real: huge amounts, broken markup, odd vectors, days without mail."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendflow.functions import dates, mail, merchant, numeric
from spendflow.operators import features, ledger, merge, summaries

LEDGER = "line_id long, account_id long, date date, merchant_clean string, amount decimal(18,2), category string"


def one(spark, value, function):
    return spark.createDataFrame([(value,)], "v string").select(function(F.col("v"))).first()[0]


@pytest.mark.parametrize("block_rows", [1_000_000, 2])
def test_large_amounts_keep_exact_statistics(spark, block_rows):
    rows = [(i, 1, dt.date(2024, 1, i), "A", Decimal(a), "Food") for i, a in enumerate(["-40000000.00", "-10000000000.00"], 1)]
    out = features.create_features(spark.createDataFrame(rows, LEDGER), {}, block_rows=block_rows).orderBy("line_id").collect()
    assert [r.rolling_mean for r in out] == [-40000000.0, -5020000000.0]
    assert out[1].rolling_std == 7042783540.62  # 9,960,000,000 / sqrt(2)


@pytest.mark.parametrize("html, text", [
    ("caf&eacute; &#38;lt; &#x41;&#66;", "café &lt; AB"),
    ("a&#9999999;b&#0;", "a�b�"),
    ("total < $5 and <b>more</b>", "total < $5 and more"),
    ("&unknown; &amp;amp;", "&unknown; &amp;"),
    ("<!-- x --><p>one</p>", "one"),
])
def test_markup(spark, html, text):
    assert one(spark, html, mail.html_to_text) == text


def test_white_space_and_line_ends(spark):
    assert one(spark, "\t12.50 ", numeric.parse_money) == Decimal("12.50")
    assert one(spark, " 2024-01-02\n", dates.parse_statement_date) == dt.date(2024, 1, 2)
    assert one(spark, "SHOP ON\n", merchant.clean_merchant) == "SHOP ON"


def test_reply_must_be_a_single_object(spark):
    good = '{"month": "2024-01", "total_spend": 1.5, "categories": [], "recommendations": "none"}'
    rows = [(1, 1, good), (2, 1, good + " That is all."), (3, 1, good + good), (4, 1, f"{good},{good}"), (5, 1, f"\n{good}\n")]
    out = summaries.validate_replies(spark.createDataFrame(rows, "reply_id long, account_id long, reply_text string"))
    assert {r.reply_id for r in out.where("valid").collect()} == {1, 5}


def test_categories_come_largest_first(spark):
    rows = [(i, 1, dt.date(2024, 1, 1), "A", Decimal(1), c) for i, c in enumerate("abbccc")]
    assert [(r.category, r.n) for r in ledger.category_counts(spark.createDataFrame(rows, LEDGER)).collect()] == [("c", 3), ("b", 2), ("a", 1)]


def test_history_alone_keeps_one_row_a_key(spark):
    rows = [(i, 1, dt.date(2024, 1, 1), "A", Decimal(1), "Food") for i in (1, 2)]
    assert [r.line_id for r in merge.merge_ledger(spark.createDataFrame(rows, LEDGER), None).collect()] == [2]
