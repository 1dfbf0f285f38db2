"""Steps that sort or group many rows get tasks by the number of rows, not by the session's shuffle setting."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendflow.operators import features, merge, partitions
from spendflow.operators.anomalies import detect_anomalies
from spendflow.operators.month_search import search_months, store_month_index

N = 4000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)


@pytest.fixture(scope="module")
def rows(spark):
    """A made-up ledger of 400 accounts."""
    return spark.range(N).select(
        F.col("id").alias("line_id"), (F.col("id") % 400).alias("account_id"), F.lit(dt.date(2024, 1, 1)).alias("date"),
        F.concat(F.lit("SHOP "), F.col("id")).alias("merchant_clean"), (-F.col("id") / 100).cast("decimal(18,2)").alias("amount"),
        F.lit("Food").alias("category")).checkpoint(eager=True)


def largest_task(out) -> int:
    return out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_features_sort_few_rows_in_a_task(rows, small_tasks):
    assert largest_task(features.create_features(rows, {})) < N / 8


def test_merge_sorts_few_rows_in_a_task(rows, small_tasks):
    merged = merge.merge_ledger(rows.unionByName(rows), None, size=N)
    assert merged.count() == N and largest_task(merged) < N / 8


def test_rows_stay_in_place_when_joined_with_few_keys(rows):
    keys = rows.select("account_id").filter("account_id < 7").distinct()
    kept = rows.join(partitions.few(keys), "account_id", "left_semi")
    assert kept.count() == N * 7 // 400 and "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_month_search_deals_its_index_out_by_rows(spark, rows, small_tasks, scratch):
    documents = rows.limit(400).select("account_id", F.lit("2024-01").alias("month"), F.to_json(F.array(F.struct(
        F.col("date").cast("string").alias("date"), "merchant_clean", "amount", "category"))).alias("doc"))
    store_month_index(documents, scratch)
    found = search_months(spark, scratch, rows.select("account_id", F.col("merchant_clean").alias("question")))
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 2
    assert found.count() == N and found.select("found_month").distinct().collect() == [("2024-01",)]
