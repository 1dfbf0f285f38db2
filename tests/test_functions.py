"""Hand-sized cases for the column expressions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendflow.functions import dates, mail, merchant, numeric
from spendflow.operators import ingest


def col_values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_merchant_cases(spark):
    cases = {
        "Walmart #3115 Anytown, ON": "WALMART ANYTOWN",
        "H&M Mall ON": "HM MALL",
        "A&W 0421 ON": "AW",
        "CHICK-FIL-A ON": "CHICKFILA",
        "Shop ON 12345": "SHOP ON",
        "PHONE CO": "PHONE",
        "Café Zoë QC": "CAF ZO",
        "12345": "",
        "Maple Burger #0421 RIVERTON ON": "MAPLE BURGER RIVERTON",
        "CORNER\u00a0SHOP\u00a0QC": "CORNERSHOP",  # no-break spaces vanish, joining the words
        "CORNER SHOP QC": "CORNER SHOP",
        "  spaced   out  ": "SPACED OUT",
    }
    got = col_values(spark, list(cases), merchant.clean_merchant)
    assert got == list(cases.values())
    assert col_values(spark, [None], merchant.clean_merchant) == [None]


def test_clean_merchant_not_idempotent(spark):
    once = col_values(spark, ["ABC DE FG"], merchant.clean_merchant)[0]
    twice = col_values(spark, [once], merchant.clean_merchant)[0]
    assert once == "ABC DE" and twice == "ABC"


def test_categorize_priority_and_duplicates(spark):
    rules = [(1, "WALMART", "Grocery"), (2, "AW", "Food"), (3, "CAW MARKET", "Grocery"),
             (4, "MARKET", "Food"), (5, "HM", "Shopping"), (6, "PIZZA", "Food"), (7, "AW", "trip")]
    df = spark.createDataFrame([(m,) for m in ["CAW MARKET", "RICHMOND PIZZA", "AW", "NOTHING", None]], "m string")
    cat, prio = merchant.categorize(F.col("m"), rules)
    got = [(r[0], r[1]) for r in df.select(cat, prio).collect()]
    # CAW MARKET contains AW (priority 2) before CAW MARKET (3): substring match inside words.
    assert got == [("Food", 2), ("Shopping", 5), ("Food", 2), ("Other", None), ("Other", None)]


def test_alert_pattern_cases(spark):
    # Made-up alert sentences for the test.
    bodies = [
        ("purchase for $12.34 at CORNER CAFE #12 on your card.", Decimal("-12.34"), "CORNER CAFE #12"),
        ("payment of $50.00 to PHONE CO.", Decimal("-50.00"), "PHONE CO"),
        ("refund of $9.99 from SHOP.CA on your card", Decimal("-9.99"), "SHOP"),
        ("purchase for $5.00 TOYS PLUS.", Decimal("-5.00"), "YS PLUS"),
        ("payment of $20.00 on your card.", Decimal("-20.00"), "on your card"),
    ]
    df = spark.createDataFrame([(b,) for b, _, _ in bodies], "b string")
    got = df.select(mail.alert_amount(F.col("b")), mail.alert_merchant(F.col("b"))).collect()
    assert [(r[0], r[1]) for r in got] == [(a, m) for _, a, m in bodies]
    misses = ["purchase for $1,234.56 at BIG STORE.", "purchase for $7.25 at RIDE* EATS on your card."]
    assert col_values(spark, misses, mail.alert_matches) == [False, False]


def test_html_to_text(spark):
    # A made-up HTML mail body for the test.
    html = ("\n <html><head><style>p{x:1}</style><script>var a = '<b>';</script></head><body><!-- note -->"
            "<p>Tom&amp;Jerry&nbsp;paid &#39;5&#39; &#x263A; <b>x</b>y</p></body></html>")
    got = col_values(spark, [html], mail.html_to_text)[0]
    assert got == "Tom&Jerry paid '5' ☺ xy"
    # &amp;lt; decodes once, to &lt;
    assert col_values(spark, ["a &amp;lt; b"], mail.decode_entities)[0] == "a &lt; b"


@pytest.mark.parametrize("html, text", [
    ("<p title='a>b'>x", "x"), ("<p class=it's>x</p> y", "x y"), ("<script>var a = '<!--';</script>x<!-- note -->y", "xy"),
    ("x<style>p {}", "x"), ("<!-->x<!--->y<!-- note --!>z", "xyz"), ("a < b <b data-x=\"1>2\" c=d>c</b>", "a < b c")])
def test_markup_is_read_from_left_to_right(spark, html, text):
    assert col_values(spark, [html], mail.html_to_text) == [text]


def test_body_choice(spark):
    df = spark.createDataFrame([("", "<p>purchase for $1.00 at A.</p>"), (None, None), ("", ""), ("plain", "<p>x</p>")],
                               "text string, html string")
    got = [r[0] for r in df.select(mail.alert_body_text(F.col("text"), F.col("html"))).collect()]
    assert got == ["purchase for $1.00 at A.", None, None, "plain"]


def test_local_day_near_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 3, 30), -300), (dt.datetime(2024, 3, 1, 23, 30), 60)],
                               "ts timestamp, off int")
    got = [r[0] for r in df.select(dates.local_day(F.col("ts"), F.col("off"))).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 2)]


def test_cycle_start(spark):
    days = [dt.date(2024, 1, 14), dt.date(2024, 1, 15), dt.date(2024, 3, 1)]
    got = col_values(spark, days, dates.cycle_start, "v date")
    assert got == [dt.date(2023, 12, 15), dt.date(2024, 1, 15), dt.date(2024, 2, 15)]


def test_statement_date_forms(spark):
    vals = ["2024-01-05", " 2024-01-05 00:00:00 ", "05/01/2024", None, "", "Date", "2024-02-30", "2024-01-05 25:00:00"]
    got = col_values(spark, vals, dates.parse_statement_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_unreadable_money_counts_as_zero(spark):
    df = spark.createDataFrame([("abc", ""), ("1,234.50", None), (" 12.50 ", "n/a"), (None, "3.10"),
                                ("Debit", "Credit")], "debit string, credit string")
    df = df.withColumn("date", F.lit("2024-01-01"))
    got = [r.amount for r in ingest.with_parsed(df).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("-12.50"), Decimal("3.10"), Decimal("0.00")]


def test_round_ratio_halves_to_even(spark):
    df = spark.createDataFrame([(125, 1000), (1015, 1000), (-8345, 1000), (3, 10), (7, 23)], "a long, b long")
    got = [r[0] for r in df.select(numeric.round_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.12, 1.02, -8.34, 0.3, 0.3]


def test_month_labels_round_trip(spark):
    got = col_values(spark, ["October 2023", "2023-10", " March 2025 ", "Octember 2023", None], dates.parse_month_label)
    assert got == [dt.date(2023, 10, 1), dt.date(2023, 10, 1), dt.date(2025, 3, 1), None, None]
    back = col_values(spark, [dt.date(2024, 10, 17)], dates.month_name, "v date")
    assert back == ["October 2024"]
