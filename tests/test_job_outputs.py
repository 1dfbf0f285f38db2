"""Jobs against hand-written rows, and the files they write against the rows they return."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendflow.operators import ingest, ledger, reports
from spendflow.plans import series_jobs

DAY = dt.date(2024, 1, 14)


def test_shared_transaction_keys(spark):
    rows = [(1, 1, DAY, "CAFE", Decimal("-4.00"), "a.csv"), (2, 1, DAY, "CAFE", Decimal("-4.00"), "b.csv"),
            (5, 1, DAY, "CAFE", Decimal("-4.00"), "b.csv"), (3, 1, DAY, None, Decimal("-1.00"), "a.csv"),
            (4, 1, DAY, None, Decimal("-1.00"), "b.csv"), (6, 2, DAY, "CAFE", Decimal("-4.00"), "a.csv")]
    lines = spark.createDataFrame(rows, "line_id long, account_id long, date date, merchant_clean string, "
                                        "amount decimal(18,2), file_name string")
    found = {r.merchant_clean: (r.account_id, r.rows, r.files, r.line_ids) for r in ledger.key_collisions(lines).collect()}
    assert found == {"CAFE": (1, 3, 2, [1, 2, 5]), None: (1, 2, 2, [3, 4])}


def test_cycles_run_from_the_fifteenth(spark):
    rows = [(1, DAY, "Food", Decimal("-4.00")), (1, DAY + dt.timedelta(1), "Food", Decimal("-5.00")),
            (1, dt.date(2024, 2, 14), "Food", Decimal("2.50")), (1, DAY, "Bills", Decimal("-1.00"))]
    spend = reports.cycle_spend(spark.createDataFrame(rows, "account_id long, date date, category string, amount decimal(18,2)"))
    assert sorted(tuple(r) for r in spend.collect()) == [
        (1, dt.date(2023, 12, 15), "Bills", Decimal("-1.00")), (1, dt.date(2023, 12, 15), "Food", Decimal("-4.00")),
        (1, dt.date(2024, 1, 15), "Food", Decimal("-2.50"))]


def test_rejected_lines_name_their_reason(spark):
    # Made-up statement lines for the test, all but one deliberately broken.
    rows = [(1, "Date", "Description", "Debit", "Credit"), (2, None, "SHOP", "1.00", None), (3, " \t", "SHOP", "1.00", None),
            (4, "2024-13-01", "SHOP", "1.00", None), (5, "2024-01-31", "SHOP", "1.00", None), (6, "Date", None, None, None)]
    lines = spark.createDataFrame(rows, "line_id long, date string, merchant string, debit string, credit string").select(
        "*", F.lit(1).alias("account_id"), F.lit("a.csv").alias("file_name"), F.col("line_id").alias("row_no"))
    assert {r.line_id: r.reason for r in ingest.rejected_lines(lines).collect()} == {
        1: "header", 2: "missing_date", 3: "missing_date", 4: "bad_date", 6: "bad_date"}


def test_forecasts_hold_five_points_and_are_written_by_account(spark, root, scratch):
    points = {}
    for r in series_jobs.category_forecast(spark, os.path.join(root, "sf0.001"), scratch).collect():
        points.setdefault((r.account_id, r.category), []).append((f"{r.ds}", r.yhat))
    assert all(len(p) == 5 for p in points.values())
    with_documents = {}
    for doc in spark.read.json(f"{scratch}/category_forecasts").select("account_id", F.to_json("forecasts").alias("f")).collect():
        for category, listed in json.loads(doc.f).items():
            with_documents[doc.account_id, category] = [(p["ds"], pytest.approx(p["yhat"])) for p in listed]
    assert {k: sorted(p) for k, p in points.items()} == with_documents
