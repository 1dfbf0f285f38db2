"""A detector that learns from analyst verdicts which transactions are anomalous.

Logistic regression on a row's features.  The amount enters by size and through fixed
steps, so a limit such as "purchases above 100" can be learned.  Steps and features
don't depend on the data, and the regularised fit has one optimum, so row order
doesn't matter.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.operators.evaluation import confusion, latest_verdicts, with_scores
from spendflow.operators.ledger import is_test_line
from spendflow.sources.sinks import write_table

AMOUNT_STEPS = (5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000)


def _signed_log(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def _inputs() -> dict[str, Column]:
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    number = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in
              ("z_score", "budget_utilization", "other_ratio", "rolling_std")}
    return {
        "_amount": _signed_log(amount),
        **{f"_over_{s}": (amount < -s).cast("double") for s in AMOUNT_STEPS},
        **{f"_{name}": _signed_log(value) for name, value in number.items()},
        "_other": F.coalesce((F.col("category") == "Other").cast("double"), F.lit(0.0)),
    }


def score_by_reviews(features: DataFrame, reviews: DataFrame, path: str) -> DataFrame:
    """Every feature row with its verdict, its side of the split and a score from 0 to 1.

    The model learns from reviewed training rows only, both verdicts weighing the same
    in total.  It is stored under ``path`` as ``model``, with its precision, recall and
    F1 on reviewed test rows as ``evaluation``.  Without two different verdicts to learn
    from, all scores are 0.5 and no model is stored.
    """
    inputs = _inputs()
    rows = (features.select("line_id", "account_id", is_test_line().alias("is_test"), *[c.alias(n) for n, c in inputs.items()])
            .join(latest_verdicts(reviews).withColumnRenamed("verdict", "label"), "line_id", "left"))
    rows = VectorAssembler(inputCols=list(inputs), outputCol="_x").transform(rows).drop(*inputs)

    training = rows.filter(F.col("label").isNotNull() & ~F.col("is_test"))
    counts = {r.label: r["count"] for r in training.groupBy("label").count().collect()}
    if len(counts) < 2:
        scored = rows.withColumn("score", F.lit(0.5))
    else:
        weight = F.when(F.col("label"), 0.5 / counts[True]).otherwise(0.5 / counts[False]) * sum(counts.values())
        fit = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w", probabilityCol="_p",
                                 regParam=1e-3, maxIter=300, tol=1e-9)
        model = fit.fit(training.select("_x", F.col("label").cast("double").alias("_y"), weight.alias("_w")))
        model.write().overwrite().save(f"{path}/model")
        scored = model.transform(rows).withColumn("score", vector_to_array("_p")[1])
    scored = scored.select("line_id", "account_id", "label", "is_test", "score")
    tested = scored.filter(F.col("label").isNotNull() & F.col("is_test"))
    write_table(with_scores(tested.agg(*confusion(F.col("score") > 0.5, F.col("label")))), f"{path}/evaluation")
    return scored
