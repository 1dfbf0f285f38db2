"""Retrieval documents, hashed text vectors, month retrieval and prompt context.

* Documents: one JSON text per account-month (its transactions in arrival order)
  and one per transaction.
* Vectors: feature hashing of word tokens into ``dim`` buckets with Spark ML's
  tokenizer and hashing transformer, L2 normalised: row by row on the JVM.
* Month retrieval: the question of a month is matched against each account's
  transaction documents of that month only, so every document meets exactly
  one question, and the top-k per question is a row-number limit that Spark
  applies per partition before the shuffle.
* Prompts: besides the retrieved documents they hold the month's total of every
  category and every flagged transaction, so what they ask for can be answered.
"""

from __future__ import annotations

import re

from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.dates import month_key, month_name
from spendflow.operators.merge import arrival_order
from spendflow.operators.partitions import spread
from spendflow.operators.summaries import FLAG_NAMES

DEFAULT_DIM = 64

PROMPT_TEMPLATE = (
    "Card spending in {month}.\n\n"
    "Name the categories that went over their budget and by how much, explain each flagged "
    "purchase in a sentence, and suggest one thing to change next month. Use only the rows given.\n\n"
    "Categories of the month:\n{categories_json}\n\n"
    "Flagged purchases:\n{flagged_json}\n\n"
    "Transactions closest to the question:\n{data_json}\n"
)


def month_documents(scored: DataFrame, size: int = 0) -> DataFrame:
    """One JSON array per account and month, rows in arrival order; ``size`` is about the number of rows."""
    elem = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "merchant_clean", "amount",
                    "category", "any_anomaly")
    rows = scored.withColumn("month", month_key(F.col("date")))
    g = spread(rows, size, "account_id", "month").groupBy("account_id", "month").agg(
        F.array_sort(F.collect_list(F.struct(arrival_order().alias("o"), elem.alias("t")))).alias("_r"))
    docs = F.transform("_r", lambda r: r["t"])
    return g.select("account_id", "month", F.size("_r").cast("long").alias("n_rows"),
                    F.to_json(docs, {"ignoreNullFields": "false"}).alias("doc"))


SCORED_DOC_COLUMNS = (
    "account_id", "line_id", "uid", "date", "merchant_clean", "amount", "category", "source", "month",
    "cumulative_category_spend", "monthly_spend_category", "budget", "budget_utilization",
    "monthly_total_spend", "other_ratio", "rolling_mean", "rolling_std", "z_score",
    "spike_anomaly", "budget_anomaly", "other_anomaly", "any_anomaly",
)


def transaction_text() -> Column:
    """A scored row as one JSON object with every scored column; dates as text."""
    fields = []
    for c in SCORED_DOC_COLUMNS:
        if c == "date":
            fields.append(F.date_format("date", "yyyy-MM-dd").alias("date"))
        elif c == "month":
            fields.append(month_key(F.col("date")).alias("month"))
        else:
            fields.append(F.col(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def transaction_documents(scored: DataFrame) -> DataFrame:
    """One document per scored row."""
    return scored.select("account_id", "date", "merchant_clean", "amount",
                         month_key(F.col("date")).alias("month"), transaction_text().alias("doc"))


def embed(docs: DataFrame, id_cols: list[str], text_col: str = "doc", dim: int = DEFAULT_DIM) -> DataFrame:
    """Hashed bag-of-words vectors, L2 normalised, as ARRAY<DOUBLE> of length ``dim``.

    Spark ML's tokenizer and hashing transformer run row by row on the JVM, so
    there is no shuffle and no Python; a document without words gets a zero vector.
    """
    tok = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim)
    base = docs.select(*id_cols, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    hashed = unit.transform(tf.transform(tok.transform(base)))
    return hashed.select(*id_cols, vector_to_array("_unit").alias("embedding"))


def l2(a: Column, b: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v))


def month_questions(months: DataFrame) -> DataFrame:
    """``months`` with the question asked of each ``month``, in words."""
    first = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    return months.withColumn("question", F.format_string("Analyze the spending for %s", month_name(first)))


def retrieve_for_months(scored: DataFrame, k: int = 20, dim: int = DEFAULT_DIM, size: int = 0) -> DataFrame:
    """Nearest ``k`` transaction documents of each account-month to that month's question.

    A question names the month only, so there are as many as calendar months and every
    task gets them all.  Rows are sent to their month without their texts and vectors, which are
    several times longer than the rows, and without the hash that settles equal distances, which does
    not compress.  The found ones get their text again.  ``size`` is about the number of rows.
    """
    doc_id = F.sha2(F.concat_ws("|", "account_id", F.col("date").cast("string"), F.coalesce("merchant_clean", F.lit("\u0000")),
                                F.col("amount").cast("string")), 256)
    months = scored.select(month_key(F.col("date")).alias("month")).distinct()
    asked = embed(month_questions(months), ["month"], "question", dim).select(
        F.col("month").alias("_month"), F.col("embedding").alias("_qv"))
    rows = scored.select(*SCORED_DOC_COLUMNS, month_key(F.col("date")).alias("_month"), transaction_text().alias("_doc"))
    rows = embed(rows, [*SCORED_DOC_COLUMNS, "_month"], "_doc", dim).join(F.broadcast(asked), "_month")
    rows = rows.withColumn("distance", l2(F.col("embedding"), F.col("_qv"))).drop("embedding", "_qv")
    rows = spread(rows, size, "account_id", "_month").withColumn("_doc_id", doc_id)
    w = Window.partitionBy("account_id", "_month").orderBy("distance", "_doc_id")
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("account_id", F.col("_month").alias("month"), F.col("rank").cast("int"),
                    transaction_text().alias("doc"), "distance"))


def flagged_rows(scored: DataFrame, size: int = 0) -> DataFrame:
    """Every flagged transaction of an account and month with its reasons, as one JSON list in arrival order."""
    reasons = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in FLAG_NAMES]))
    row = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "merchant_clean", "amount", "category",
                   reasons.alias("reasons"))
    flagged = scored.filter("any_anomaly").withColumn("month", month_key(F.col("date")))
    return (spread(flagged, size, "account_id", "month").groupBy("account_id", "month")
            .agg(F.array_sort(F.collect_list(F.struct(arrival_order().alias("o"), row.alias("t")))).alias("_r"))
            .select("account_id", "month", F.size("_r").cast("long").alias("n_flagged"),
                    F.to_json(F.transform("_r", lambda r: r["t"]), {"ignoreNullFields": "false"}).alias("flagged")))


def prompt_context(hits: DataFrame, summaries: DataFrame, scored: DataFrame,
                   template: str = PROMPT_TEMPLATE, size: int = 0) -> DataFrame:
    """Per account and month: the retrieved documents in rank order as a JSON list, and the filled prompt.

    The template's ``{categories_json}`` becomes the month's summary of every category (spend, budget,
    per cent over it) and ``{flagged_json}`` every flagged transaction, retrieved or not.
    ``size`` is about the number of scored rows.
    """
    context = spread(hits, size, "account_id", "month").groupBy("account_id", "month").agg(
        F.array_sort(F.collect_list(F.struct("rank", "doc"))).alias("_h")).select(
        "account_id", "month", F.size("_h").cast("long").alias("n_docs"),
        F.to_json(F.transform("_h", lambda h: h["doc"])).alias("context"))
    categories = F.transform("categories", lambda c: F.struct(
        c["category"].alias("category"), c["monthly_spend"].alias("monthly_spend"), c["budget"].alias("budget"),
        c["overspend_percent"].alias("overspend_percent")))
    totals = summaries.select("account_id", "month", F.to_json(categories).alias("categories"))
    months = (context.join(totals, ["account_id", "month"], "left")
              .join(flagged_rows(scored, size), ["account_id", "month"], "left")
              .withColumn("categories", F.coalesce("categories", F.lit("[]")))
              .withColumn("flagged", F.coalesce("flagged", F.lit("[]")))
              .withColumn("n_flagged", F.coalesce("n_flagged", F.lit(0).cast("long"))))
    values = {"{month}": month_name(F.to_date(F.concat("month", F.lit("-01")))), "{categories_json}": F.col("categories"),
              "{flagged_json}": F.col("flagged"), "{data_json}": F.col("context")}
    pieces = re.split("(" + "|".join(map(re.escape, values)) + ")", template)
    prompt = F.concat(*[values[p] if p in values else F.lit(p) for p in pieces])
    return months.select("account_id", "month", "n_docs", "n_flagged", "context", prompt.alias("prompt"))
