"""Statement CSV exports, CSV round trips and month-chunk files."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from spendflow.operators import ingest
from spendflow.sources import sinks
from spendflow.sources.tables import read_statement_csv


def test_statement_csv_with_and_without_header(spark, scratch):
    # A made-up statement export for the test.
    lines = ["2024-01-05,CORNER CAFE #12 ON,4.50,,XXXX0001", "2024-01-06,PAYROLL,,1200.00,XXXX0001"]
    plain = os.path.join(scratch, "plain.csv")
    headed = os.path.join(scratch, "headed.csv")
    with open(plain, "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(headed, "w") as f:
        f.write("Date,Description,Debit,Credit,Card\n" + "\n".join(lines) + "\n")
    a = read_statement_csv(spark, plain)
    b = read_statement_csv(spark, headed, header=True)
    assert a.collect() == b.collect()
    raw = ingest.with_parsed(a).orderBy("date").collect()
    assert [r.amount for r in raw] == [Decimal("-4.50"), Decimal("1200.00")]
    # Read as headerless, the header line is an ordinary line whose date fails.
    c = read_statement_csv(spark, headed)
    assert c.count() == 3


def test_bad_csv_fails(spark, scratch):
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as f:
        f.write('2024-01-05,"unclosed,4.50,,X\n2024-01-06,A,B,C,D,E,F\n')
    with pytest.raises(Exception):
        read_statement_csv(spark, bad).collect()


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 2), "SHOP", Decimal("-1.25"), "Other")],
                               "line_id long, date date, merchant_clean string, amount decimal(18,2), category string")
    path = os.path.join(scratch, "ledger_csv")
    sinks.write_csv(df, path)
    back = spark.read.schema(df.schema).option("header", True).csv(path)
    assert back.collect() == df.collect()
