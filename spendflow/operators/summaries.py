"""Month summaries, plain-text month reports, multi-month roll-ups and reply validation.

A summary is built per account and month in two map-side-combined aggregations:
rows to (account, month, category), then categories to (account, month).  The
per-month category list is bounded by the number of categories.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.dates import month_key
from spendflow.functions.numeric import round_ratio
from spendflow.operators.features import budget_lookup
from spendflow.operators.merge import arrival_order
from spendflow.operators.partitions import spread

FLAG_NAMES = ("budget_anomaly", "other_anomaly", "spike_anomaly")

CATEGORY_SUMMARY = (
    "struct<category:string,monthly_spend:double,budget:double,overspend_percent:double,"
    "anomalies:array<string>,rolling_mean:double,rolling_std:double>"
)


def overspend_percent(spend_c: Column, budget_c: Column) -> Column:
    """r((|spend| - budget) / budget * 100); 100 for spend against a 0 budget, 0 when both are 0."""
    return (F.when(budget_c == 0, F.when(spend_c == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
             .otherwise(round_ratio(F.abs(spend_c) - budget_c, budget_c, scale=100.0)))


def category_months(scored: DataFrame, budgets: Mapping[str, Decimal], size: int = 0) -> DataFrame:
    """One row per account, month (yyyy-MM) and category with the summary measures."""
    raised = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in FLAG_NAMES]))
    rows = scored.withColumn("_mkey", month_key(F.col("date"))).withColumn("_raised", raised)
    g = spread(rows, size, "account_id", "_mkey").groupBy("account_id", "_mkey", "category").agg(
        F.sum((F.col("amount") * 100).cast("long")).alias("_s"),
        F.sum(F.when(F.col("amount") < 0, (F.col("amount") * 100).cast("long")).otherwise(0)).alias("_neg"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_raised")))).alias("anomalies"),
        F.max_by(F.struct("rolling_mean", "rolling_std"), arrival_order()).alias("_last"),
    )
    budget = budget_lookup(budgets, F.col("category"))
    budget_c = (budget * 100).cast("long")
    return g.select(
        "account_id", F.col("_mkey").alias("month"), "category", "_neg",
        (F.col("_s") / 100.0).alias("monthly_spend"),
        budget.cast("double").alias("budget"),
        overspend_percent(F.col("_s"), budget_c).alias("overspend_percent"),
        "anomalies",
        F.col("_last.rolling_mean").alias("rolling_mean"),
        F.col("_last.rolling_std").alias("rolling_std"),
    )


def recommendation_text(categories: Column) -> Column:
    over = F.transform(F.filter(categories, lambda c: c["overspend_percent"] > 0), lambda c: c["category"])
    return (F.when(F.size(over) > 0,
                   F.concat(F.lit("Over budget in: "), F.array_join(over, ", "),
                            F.lit(". Reduce spending in these categories next month.")))
             .otherwise(F.lit("All categories are within budget.")))


def monthly_summaries(scored: DataFrame, budgets: Mapping[str, Decimal], size: int = 0) -> DataFrame:
    """The nested month summary per account and month; ``size`` is about the number of scored rows."""
    cm = category_months(scored, budgets, size)
    elem = F.struct("category", "monthly_spend", "budget", "overspend_percent", "anomalies",
                    "rolling_mean", "rolling_std")
    s = cm.groupBy("account_id", "month").agg(
        (F.sum("_neg") / 100.0).alias("total_spend"),
        F.array_sort(F.collect_list(elem)).alias("categories"),
    )
    return s.withColumn("recommendations", recommendation_text(F.col("categories")))


def _money(x: Column) -> Column:
    return F.format_string("%.2f", x)


def month_reports(summaries: DataFrame, scored: DataFrame, size: int = 0) -> DataFrame:
    """Plain-text report per account and month: categories against budget, flagged rows, verdict."""
    flagged = scored.filter(F.col("any_anomaly")).withColumn("month", month_key(F.col("date")))
    flagged = (spread(flagged, size, "account_id", "month")
               .withColumn("_why", F.array_join(F.array_compact(F.array(
                   *[F.when(F.col(n), F.lit(n)) for n in FLAG_NAMES])), ", "))
               .groupBy("account_id", "month")
               .agg(F.count(F.lit(1)).alias("flagged_count"),
                    F.array_sort(F.collect_list(F.struct(
                        "date", F.coalesce("merchant_clean", F.lit("(unknown merchant)")).alias("m"),
                        "amount", "_why"))).alias("_rows")))
    s = summaries.join(flagged, ["account_id", "month"], "left")
    cat_lines = F.transform(F.col("categories"), lambda c: F.format_string(
        "- %s: spent %s against a budget of %s (%s%% of budget change)",
        c["category"], _money(F.abs(c["monthly_spend"])), _money(c["budget"]), _money(c["overspend_percent"])))
    flag_lines = F.transform(F.coalesce(F.col("_rows"), F.array()), lambda r: F.format_string(
        "- %s %s %s: %s", F.date_format(r["date"], "yyyy-MM-dd"), r["m"], r["amount"].cast("string"), r["_why"]))
    total_budget = F.aggregate(F.col("categories"), F.lit(0.0), lambda acc, c: acc + c["budget"])
    over = F.exists(F.col("categories"), lambda c: c["overspend_percent"] > 0)
    within_total = F.abs(F.col("total_spend")) <= total_budget
    verdict = F.format_string(
        "Overall: total spend %s against a total budget of %s, %s.",
        _money(F.abs(F.col("total_spend"))), _money(total_budget),
        F.when(within_total, F.lit("within total budget")).otherwise(F.lit("over total budget")))
    report = F.concat_ws(
        "\n",
        F.format_string("Spending report for %s", F.col("month")),
        F.lit("Categories:"), F.array_join(cat_lines, "\n"),
        F.when(F.size(flag_lines) > 0, F.concat(F.lit("Flagged transactions:\n"), F.array_join(flag_lines, "\n")))
         .otherwise(F.lit("Flagged transactions: none")),
        verdict,
    )
    return s.select("account_id", "month",
                    F.coalesce(F.col("flagged_count"), F.lit(0)).cast("long").alias("flagged_count"),
                    over.alias("over_budget"), report.alias("report"))


def rollup(summaries: DataFrame) -> DataFrame:
    """Per account and category across months: months, total spend, months over budget, flags ever raised."""
    c = summaries.select("account_id", "month", F.explode("categories").alias("c"))
    return c.groupBy("account_id", F.col("c.category").alias("category")).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("c.monthly_spend").alias("total_spend"),
        F.count_if(F.col("c.overspend_percent") > 0).alias("over_budget_months"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("c.anomalies")))).alias("anomalies"),
    )


_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_num(kind: Column) -> Column:
    return F.coalesce(kind.rlike(_NUMERIC), F.lit(False))


def _is(kind: Column, name: str) -> Column:
    return F.coalesce(kind == name, F.lit(False))


def _is_prefix(kind: Column, prefix: str) -> Column:
    return F.coalesce(kind.startswith(prefix), F.lit(False))


def validate_replies(replies: DataFrame) -> DataFrame:
    """Check every reply against the summary schema; parsed values for valid ones, a reason otherwise.

    Parsing goes through VARIANT, which keeps JSON types exact, so a number where
    text belongs (or text where a number belongs) is caught rather than coerced.
    """
    text = F.regexp_replace(F.col("reply_text"), r"^(?U)\s+|(?U)\s+$", "")
    # The parser stops after the first value; only a single one also parses within a list and an object.
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"reply":'), text, F.lit("}"))).isNotNull())
    v = F.when(alone, F.try_parse_json(text))
    cats = F.try_variant_get(v, "$.categories", "array<variant>")

    def good_category(e: Column) -> Column:
        anomalies = F.try_variant_get(e, "$.anomalies", "array<variant>")
        return (_is_prefix(F.schema_of_variant(e), "OBJECT")
                & _is(_kind(e, "$.category"), "STRING")
                & _is_num(_kind(e, "$.monthly_spend")) & _is_num(_kind(e, "$.budget"))
                & _is_num(_kind(e, "$.overspend_percent"))
                & _is_num(_kind(e, "$.rolling_mean")) & _is_num(_kind(e, "$.rolling_std"))
                & _is_prefix(_kind(e, "$.anomalies"), "ARRAY")
                & F.coalesce(F.forall(anomalies, lambda a: _is(F.schema_of_variant(a), "STRING")), F.lit(False)))

    reason = (F.when(F.col("reply_text").isNull() | (F.length(text) == 0), F.lit("empty reply"))
               .when(v.isNull(), F.lit("not valid JSON"))
               .when(~_is_prefix(F.schema_of_variant(v), "OBJECT"), F.lit("not a JSON object"))
               .when(~_is(_kind(v, "$.month"), "STRING"), F.lit("month missing or not a string"))
               .when(~_is_num(_kind(v, "$.total_spend")), F.lit("total_spend missing or not a number"))
               .when(~_is_prefix(_kind(v, "$.categories"), "ARRAY"), F.lit("categories missing or not a list"))
               .when(~F.coalesce(F.forall(cats, good_category), F.lit(False)),
                     F.lit("a category entry is missing a field or has a wrong type"))
               .when(~_is(_kind(v, "$.recommendations"), "STRING"), F.lit("recommendations missing or not a string")))
    out = replies.withColumn("_v", v).withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return out.select(
        "reply_id", "account_id", "valid",
        F.when(F.col("valid"), F.variant_get(F.col("_v"), "$.month", "string")).alias("month_out"),
        F.when(F.col("valid"), F.variant_get(F.col("_v"), "$.total_spend", "double")).alias("total_spend"),
        "reason",
        F.when(F.col("valid"), F.col("_v")).alias("_parsed"),
    )
