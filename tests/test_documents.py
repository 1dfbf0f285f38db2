"""Round trips and brute-force checks for the document, summary and retrieval jobs."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from spendflow.operators import partitions
from spendflow.operators import retrieval as RT
from spendflow.operators import summaries as SM
from spendflow.plans import inputs, scoring_jobs


@pytest.fixture(scope="module")
def scored(spark, root):
    return scoring_jobs.scored(spark, os.path.join(root, "sf0.001")).checkpoint(eager=True)


def test_month_documents_parse_back(scored):
    docs = RT.month_documents(scored).collect()
    assert sum(d.n_rows for d in docs) == scored.count()
    for d in docs[:20]:
        items = json.loads(d.doc)
        assert len(items) == d.n_rows and all(i["date"].startswith(d.month) for i in items)


def test_summaries_pass_validation_and_totals_agree(spark, root, scored):
    budgets = inputs.budgets(spark, os.path.join(root, "sf0.001"))
    summ = SM.monthly_summaries(scored, budgets)
    as_replies = summ.select(F.monotonically_increasing_id().alias("reply_id"), "account_id", "month",
                             F.current_timestamp().alias("received_at"),
                             F.to_json(F.struct("month", "total_spend", "categories", "recommendations"))
                              .alias("reply_text"))
    checked = SM.validate_replies(as_replies)
    assert checked.filter(~F.col("valid")).count() == 0
    per_month = {(r.account_id, r.month): r.total_spend for r in summ.collect()}
    expect = (scored.withColumn("month", F.date_format("date", "yyyy-MM"))
              .groupBy("account_id", "month")
              .agg(F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(0)).alias("t")).collect())
    for r in expect:
        assert per_month[(r.account_id, r.month)] == pytest.approx(float(r.t))
    rolled = {(r.account_id, r.category): r.months for r in SM.rollup(summ).collect()}
    counts = (summ.select("account_id", F.explode("categories").alias("c"))
              .groupBy("account_id", "c.category").count().collect())
    assert {(r.account_id, r.category): r["count"] for r in counts} == rolled


def test_month_reports_name_every_category(spark, root, scored):
    budgets = inputs.budgets(spark, os.path.join(root, "sf0.001"))
    summ = SM.monthly_summaries(scored, budgets)
    reports = {(r.account_id, r.month): r for r in SM.month_reports(summ, scored).collect()}
    for s in summ.collect()[:30]:
        rep = reports[(s.account_id, s.month)]
        for c in s.categories:
            assert f"- {c.category}: spent" in rep.report
        assert rep.over_budget == any(c.overspend_percent > 0 for c in s.categories)


def test_embeddings_are_unit_vectors_and_deterministic(spark):
    docs = spark.createDataFrame([(1, "coffee at the corner cafe"), (2, "coffee at the corner cafe"), (3, ""),
                                  (4, "rent payment for march")], "id long, doc string")
    got = {r.id: np.array(r.embedding) for r in RT.embed(docs, ["id"], "doc", 32).collect()}
    assert np.allclose(got[1], got[2])
    assert np.isclose(np.linalg.norm(got[1]), 1.0) and np.isclose(np.linalg.norm(got[4]), 1.0)
    assert np.allclose(got[3], 0.0)


def test_month_retrieval_matches_brute_force(scored):
    hits = RT.retrieve_for_months(scored, k=5).collect()
    by_month = {}
    for h in hits:
        by_month.setdefault((h.account_id, h.month), []).append(h)
    for key, hs in list(by_month.items())[:10]:
        ranks = sorted(h.rank for h in hs)
        assert ranks == list(range(1, len(hs) + 1))
        dists = [h.distance for h in sorted(hs, key=lambda h: h.rank)]
        assert dists == sorted(dists)
    n_rows = scored.withColumn("month", F.date_format("date", "yyyy-MM")).groupBy("account_id", "month").count()
    for r in n_rows.collect():
        assert len(by_month[(r.account_id, r.month)]) == min(5, r["count"])


def test_month_retrieval_shuffles_rows_without_texts_and_vectors(scored):
    plan = RT.retrieve_for_months(scored)._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Window")].splitlines()[0] + plan[plan.index("Window"):].splitlines()[1]
    assert "doc_id" in above and "embedding" not in above and "_doc#" not in above and "_text" not in above
    physical = RT.retrieve_for_months(scored)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical and "SortMergeJoin" not in physical


def test_month_retrieval_hashes_rows_where_they_are_ranked(scored, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 200)
    dealt = RT.retrieve_for_months(scored, k=5, size=scored.count())
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    sent = plan[plan.index("RepartitionByExpression"):]
    assert "distance" in sent and "_doc_id" not in sent
    assert sorted(dealt.collect()) == sorted(RT.retrieve_for_months(scored, k=5).collect())


def test_month_retrieval_top_docs_equal_numpy_ranking(spark, scored):
    hits = RT.retrieve_for_months(scored, k=5)
    key = hits.select("account_id", "month").orderBy("account_id", "month").first()
    docs = (RT.transaction_documents(scored)
            .filter((F.col("account_id") == key.account_id) & (F.col("month") == key.month))
            .select(F.monotonically_increasing_id().alias("i"), "doc").collect())
    ddf = spark.createDataFrame([(d.i, d.doc) for d in docs], "i long, doc string")
    vecs = {r.i: np.array(r.embedding) for r in RT.embed(ddf, ["i"], "doc").collect()}
    q = RT.month_questions(spark.createDataFrame([(key.account_id, key.month)], "account_id long, month string"))
    qv = np.array(RT.embed(q, ["account_id", "month"], "question").first().embedding)
    text = {d.i: d.doc for d in docs}
    dist = sorted((float(np.linalg.norm(v - qv)), text[i]) for i, v in vecs.items())
    mine = sorted((h.distance, h.doc) for h in hits.filter(
        (F.col("account_id") == key.account_id) & (F.col("month") == key.month)).collect())
    assert [d for d, _ in mine] == pytest.approx([d for d, _ in dist[:len(mine)]])


def test_prompts_hold_the_whole_month(spark, root, scored):
    budgets = inputs.budgets(spark, os.path.join(root, "sf0.001"))
    summaries = SM.monthly_summaries(scored, budgets)
    prompts = RT.prompt_context(RT.retrieve_for_months(scored, k=2), summaries, scored)
    found = {(r.account_id, r.month): r for r in prompts.collect()}
    flagged = {}
    for r in scored.filter("any_anomaly").collect():
        flagged.setdefault((r.account_id, f"{r.date:%Y-%m}"), []).append((f"{r.date}", float(r.amount)))
    assert max(map(len, flagged.values())) > 2  # more than were retrieved
    for s in summaries.collect():
        prompt, key = found[(s.account_id, s.month)], (s.account_id, s.month)
        lines = prompt.prompt.split("\n")
        categories = json.loads(lines[lines.index("Categories of the month:") + 1])
        assert [(c["category"], c["overspend_percent"]) for c in categories] == \
            [(c.category, c.overspend_percent) for c in s.categories]
        purchases = json.loads(lines[lines.index("Flagged purchases:") + 1])
        assert sorted((p["date"], p["amount"]) for p in purchases) == sorted(flagged.get(key, []))
        assert all(p["reasons"] for p in purchases) and prompt.n_flagged == len(purchases)
        assert prompt.context in prompt.prompt
