"""What statement files change that arrive long after the month they cover.

The lines of one file for one account and month land together, at the time of
the first of them.  A transaction counts from its first landing, by file or by
mail; later copies change nothing.  What a month looked like at any moment then
follows from running sums in landing order, over one row for each landing and
category, so no month is ever scored again.

Within a month, all transactions of a category share their totals, ratios and
flags.  (The spike flag cannot rise: five values never lie more than three
standard deviations apart.)  So it is enough to compare the categories before
and after a late landing, and to count their transactions.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.dates import local_day
from spendflow.functions.numeric import cents, from_cents, round_ratio
from spendflow.operators.anomalies import combine, flags
from spendflow.operators.features import budget_lookup
from spendflow.operators.ledger import TXN_KEY

#: Calendar months between a month and the landing from which it is late.  Ordinary exports land in the next month.
LATE_MONTHS = 2

MONTH = ("account_id", "month")
SUMS = ("rows", "total", "spent", "other")


def file_landings(lines: DataFrame) -> DataFrame:
    """One row for each account, month and file of ``lines``: when it landed, as ``landing`` (time, 1, file name)."""
    landed = lines.groupBy(*MONTH, "file_name").agg(F.min("loaded_at").alias("landed_at"))
    return landed.withColumn("landing", F.struct("landed_at", F.lit(1).alias("by_file"), "file_name"))


def first_landings(lines: DataFrame, landings: DataFrame, mail: DataFrame) -> DataFrame:
    """Every transaction once, with its category and first ``landing``.  At equal times mail comes before files."""
    by_mail = F.struct("landed_at", F.lit(0).alias("by_file"), F.lit("").alias("file_name"))
    both = lines.join(landings, [*MONTH, "file_name"]).select(*TXN_KEY, "category", "landing").union(
        mail.select(*TXN_KEY, "category", by_mail.alias("landing")))
    first = both.groupBy(*TXN_KEY).agg(F.min("category").alias("category"), F.min("landing").alias("landing"))
    return first.withColumn("month", F.trunc("date", "MM").cast("date"))


def state(when: str, budgets: Mapping[str, Decimal]) -> Column:
    """What the transactions of a category show, from its own sums and those of the month (``month_*``)."""
    own, month = ({s: F.col(f"{prefix}{s}_{when}") for s in SUMS} for prefix in ("", "month_"))
    budget = cents(budget_lookup(budgets, F.col("category")))
    utilization = round_ratio(F.abs(own["total"]), F.when(budget == 0, F.lit(100)).otherwise(budget))
    rows = F.when(month["rows"] > 0, month["rows"])
    raised = flags(F.lit(0.0), utilization, month["other"].cast("double") / rows, 3.0, 1.0, 0.3)
    return F.struct(
        from_cents(own["total"]).alias("monthly_spend_category"), from_cents(month["spent"]).alias("monthly_total_spend"),
        utilization.alias("budget_utilization"), round_ratio(month["other"], rows).alias("other_ratio"),
        combine(*raised).alias("any_anomaly"))


def late_effects(landings: DataFrame, transactions: DataFrame, budgets: Mapping[str, Decimal]) -> DataFrame:
    """One row for each late landing and category of its month.

    Holds the ``landing``, the category's ``rows_before`` and ``rows_new``, and how
    its transactions look ``before`` and ``after``.
    """
    amount = cents(F.col("amount"))
    steps = transactions.groupBy(*MONTH, "category", "landing").agg(
        F.count("*").alias("rows"), F.sum(amount).alias("total"), F.sum(F.least(amount, F.lit(0))).alias("spent"),
        F.count(F.when(F.col("category") == "Other", 1)).alias("other"))
    landed = local_day(F.col("landed_at"), F.lit(0))
    months = 12 * (F.year(landed) - F.year("month")) + F.month(landed) - F.month("month")
    late = landings.where(months >= LATE_MONTHS).select(*MONTH, "landing")
    # A late landing is compared in every category, also in those that it adds nothing to.
    marks = late.join(steps.select(*MONTH, "category").distinct(), list(MONTH)).select(
        *MONTH, "category", "landing", *[F.lit(0).cast("long").alias(s) for s in SUMS], F.lit(True).alias("late"))
    timeline = steps.withColumn("late", F.lit(False)).unionByName(marks).groupBy(*MONTH, "category", "landing").agg(
        *[F.sum(s).alias(s) for s in SUMS], F.max("late").alias("late"))

    earlier = Window.partitionBy(*MONTH, "category").orderBy("landing").rowsBetween(Window.unboundedPreceding, -1)
    sums = timeline.withColumns({f"{s}_before": F.coalesce(F.sum(s).over(earlier), F.lit(0)) for s in SUMS}).where("late")
    sums = sums.withColumns({f"{s}_after": F.col(f"{s}_before") + F.col(s) for s in SUMS})
    whole = Window.partitionBy(*MONTH, "landing")
    sums = sums.withColumns({f"month_{s}_{when}": F.sum(f"{s}_{when}").over(whole) for s in SUMS for when in ("before", "after")})
    return sums.select(*MONTH, "landing", "category", "rows_before", F.col("rows").alias("rows_new"),
                       state("before", budgets).alias("before"), state("after", budgets).alias("after"))


def late_file_report(effects: DataFrame) -> DataFrame:
    """One row for each late file and month: transactions known before, new ones, and known ones that change."""
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    reflagged = F.col("before.any_anomaly") != F.col("after.any_anomaly")
    counted = effects.groupBy(*MONTH, "landing").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_new").alias("new_rows"),
        F.sum(F.when(changed, F.col("rows_before")).otherwise(0)).alias("changed_rows"),
        F.sum(F.when(reflagged, F.col("rows_before")).otherwise(0)).alias("reflagged_rows"))
    return counted.select("account_id", "landing.file_name", "month", "landing.landed_at", "rows_before", "new_rows",
                          "changed_rows", "reflagged_rows")


def changed_transactions(effects: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every transaction that a late file changes, with the file and the values before and after."""
    changed = effects.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *MONTH, "category", F.col("landing").alias("late"), "before", "after")
    known = transactions.join(changed, [*MONTH, "category"]).where(F.col("landing") < F.col("late"))
    return known.select(*TXN_KEY, "category", "late.file_name", "late.landed_at", "before", "after")
