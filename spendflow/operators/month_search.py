"""Free-text search for the month of an account that a purchase question is about.

The stored index holds, for every account and term, the months whose document uses
it.  Terms are the words and amounts of a transaction and every two neighbours among
them, so a merchant beside its amount counts more than both far apart.  A term weighs
more the fewer months of the account use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators.partitions import spread
from spendflow.sources.sinks import write_table

TERM = r"([0-9]+\.[0-9]+|[\p{L}\p{N}]+)"
TRANSACTIONS = "array<struct<date:string,merchant_clean:string,amount:decimal(18,2),category:string>>"


def terms(text: Column) -> Column:
    """Distinct lower-case words and amounts of a text, and its neighbouring pairs."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(1))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.array_compact(F.concat(words, pairs)))


def store_month_index(documents: DataFrame, path: str) -> None:
    """Index month documents (``account_id``, ``month``, ``doc``) at ``path``, replacing an older index."""
    rows = documents.select("account_id", "month", F.explode(F.from_json("doc", TRANSACTIONS)).alias("t"))
    text = F.concat_ws(" ", "t.merchant_clean", F.abs("t.amount").cast("string"), "t.category")
    used = rows.select("account_id", "month", F.explode(terms(text)).alias("term"))
    index = used.groupBy("account_id", "term", "month").agg(F.count(F.lit(1)).alias("uses"))
    write_table(index, f"{path}/terms")
    write_table(documents.select("account_id", "month").distinct(), f"{path}/months")


def search_months(spark: SparkSession, path: str, questions: DataFrame) -> DataFrame:
    """``found_month`` for every distinct (``account_id``, ``question``): the month that fits best.

    Equal scores take the month that uses the terms more often, then the latest.  A
    question without a known term gets the account's latest month; one of an account
    without documents gets null.
    """
    months = spark.read.parquet(f"{path}/months").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_months"), F.max("month").alias("latest"))
    asked = questions.select("account_id", "question").distinct()
    index = spark.read.parquet(f"{path}/terms")
    # One entry a term: an account has few months, so the list stays short however many rows it has.
    size = index.count()
    entries = spread(index, size, "account_id", "term").groupBy("account_id", "term").agg(F.collect_list(F.struct("month", "uses")).alias("in_months"))
    hits = (asked.select("account_id", "question", F.explode(terms(F.col("question"))).alias("term"))
            .join(entries, ["account_id", "term"]).join(months, "account_id")
            .withColumn("weight", F.log(1 + F.col("n_months") / F.size("in_months")))
            .select("account_id", "question", "weight", F.inline("in_months")))
    scores = spread(hits, size, "account_id", "question").groupBy("account_id", "question", "month").agg(
        F.round(F.sum("weight"), 9).alias("score"), F.sum("uses").alias("uses"))
    best = scores.groupBy("account_id", "question").agg(
        F.max_by("month", F.struct("score", "uses", "month")).alias("best"))
    return (asked.join(months, "account_id", "left").join(best, ["account_id", "question"], "left")
            .select("account_id", "question", F.coalesce("best", "latest").alias("found_month")))
