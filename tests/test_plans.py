"""Physical plan checks: no Python in the scoring path, every window partitioned, scans pruned."""

import os

from spendflow.operators.reports import run_counts
from spendflow.plans import inputs, scoring_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_no_global_window(spark, root):
    base = os.path.join(root, "sf0.001")
    plan = plan_text(scoring_jobs.scored(spark, base))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            assert "], [], [" not in line, line


def test_ledger_scan_reads_only_needed_columns(spark, root):
    base = os.path.join(root, "sf0.001")
    plan = plan_text(inputs.ledger(spark, base))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    assert all("card_no" not in s and "loaded_at" not in s and "file_name" not in s for s in scans)


def test_daily_scoring_stores_its_counts(spark, root, scratch):
    rows = scoring_jobs.daily_scoring(spark, os.path.join(root, "sf0.001"), scratch)
    stored = spark.read.parquet(os.path.join(scratch, "run_counts"))
    assert stored.collect() == run_counts(rows).collect()
