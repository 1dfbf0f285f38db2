"""Per-row month, budget and rolling features over the ledger.

For every ledger row, within its account:

* ``cumulative_category_spend`` - running sum of the (month, category) group in order;
* ``monthly_spend_category`` - that group's total;
* ``budget`` / ``budget_utilization`` - the category budget and r(|group total| / budget);
* ``monthly_total_spend`` - net or expense-only total of the month;
* ``other_ratio`` - r(share of the month's rows in ``Other``);
* ``rolling_mean`` / ``rolling_std`` / ``z_score`` - over the current and 4 preceding rows
  of the category in order, across months.

r() is exact two-decimal rounding, halves to even, done on integer cents.

How it scales
-------------
Ordered windows over (account, category) put a whole group into one task, and one
account may hold a large share of all rows.  Groups larger than ``block_rows`` are
therefore cut into ordered blocks of similar size, which are ranges of the whole order
key; everything else is one block per group.  A small block table then
carries what a block needs from the blocks before it: the running-sum offset of
each month and the last few rows of the category (the "halo" that the first rows
of a block need for their rolling frame).  Month and group totals are computed from
per-block partial sums, never by a window over a hot month.  Rows are shuffled once,
on the block key, and the windows reuse that partitioning; only rows of cut groups
are shuffled once more, to cut them.  The number of tasks follows the number of rows
(see ``partitions``), so the rows that a task sorts do not grow with the ledger.

The list of oversized groups is bounded by ``rows / block_rows``; it is counted
before it is broadcast and falls back to a shuffle join beyond ``max_hot_groups``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendflow.functions.numeric import MONEY, from_cents, round_ratio
from spendflow.operators.partitions import spread

GROUP = ("account_id", "category")
BLOCK = ("account_id", "category", "_blk")

#: A task sorts and holds a whole block for its windows, so this bounds its memory however busy an account is.
DEFAULT_BLOCK_ROWS = 250_000
DEFAULT_MAX_HOT_GROUPS = 100_000

# Rolling frames: name -> (first, last) row offset relative to the current row.
CURRENT_FRAME = ("roll", -4, 0)
PRIOR_FRAME = ("prior", -5, -1)


def budget_lookup(budgets: Mapping[str, Decimal], category: Column) -> Column:
    """Category budget from a literal map; unknown categories get 0."""
    if not budgets:
        return F.lit(0).cast(MONEY)
    entries = []
    for k, v in sorted(budgets.items()):
        entries += [F.lit(k), F.lit(v).cast(MONEY)]
    return F.coalesce(F.try_element_at(F.create_map(*entries), category), F.lit(0).cast(MONEY))


def _assign_blocks(rows: DataFrame, order: Sequence[str], block_rows: int, max_hot_groups: int) -> tuple[DataFrame, int]:
    """Add ``_blk``: 0 for ordinary groups; ordered blocks of about ``block_rows`` rows for larger groups.

    Also returns the number of rows, which are dealt out by block.

    Blocks are ranges of the whole order key, so a busy day is cut like any other stretch.
    They are stored at once: Spark draws the limits from a sample, and all readers must see the same.
    """
    counts, busy = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n")), F.col("_n") > block_rows
    size, groups, total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(busy), F.sum(F.when(busy, F.col("_n")))).first()
    if not groups:
        # Without a constant in the key Spark sees that the windows need no other shuffle.
        return spread(rows, size, *GROUP).withColumn("_blk", F.lit(0).cast("long")).withColumn("_split", F.lit(False)), size
    keys = counts.filter(busy).select(*GROUP).checkpoint(eager=True)
    if groups <= max_hot_groups:
        keys = F.broadcast(keys)
    split = (rows.join(keys, list(GROUP), "left_semi")
             .repartitionByRange(math.ceil(total / block_rows), *GROUP, *order)
             .withColumn("_blk", F.spark_partition_id().cast("long")).withColumn("_split", F.lit(True))
             .checkpoint(eager=True))
    whole = (rows.join(keys, list(GROUP), "left_anti")
             .withColumn("_blk", F.lit(0).cast("long")).withColumn("_split", F.lit(False)))
    return spread(whole.unionByName(split), size, *BLOCK), size


def _square(c: Column) -> Column:
    """Cents squared, exact for any amount that money holds."""
    return (c.cast("decimal(19,0)") * c.cast("decimal(19,0)")).cast("decimal(38,0)")


def _frame_sums(elems: Column) -> tuple[Column, Column, Column]:
    """(count, sum, sum of squares) of the ``c`` field of an array of structs, exact."""
    n = F.size(elems).cast("long")
    s = F.aggregate(elems, F.lit(0).cast("decimal(38,0)"), lambda acc, e: acc + e["c"])
    ss = F.aggregate(elems, F.lit(0).cast("decimal(38,0)"), lambda acc, e: (acc + _square(e["c"])).cast("decimal(38,0)"))
    return n, s, ss


def _rounded_stats(n: Column, s: Column, ss: Column) -> tuple[Column, Column]:
    """Rounded mean and sample std in integer cents (doubles); NULL for an empty frame."""
    mean_c = F.when(n > 0, F.rint(s.cast("double") / n.cast("double")))
    num = n.cast("decimal(38,0)") * ss - s * s
    den = (n * (n - 1)).cast("double")
    std_c = F.when(n == 1, F.lit(0.0)).when(n > 1, F.rint(F.sqrt(F.greatest(num.cast("double"), F.lit(0.0)) / den)))
    return mean_c, std_c


def compute_features(
    ledger: DataFrame,
    budgets: Mapping[str, Decimal],
    order: Sequence[str] = ("date", "line_id"),
    total: str = "net",
    frames: Sequence[tuple[str, int, int]] = (CURRENT_FRAME,),
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_hot_groups: int = DEFAULT_MAX_HOT_GROUPS,
    materialize: bool = True,
) -> DataFrame:
    """Add the feature columns to ledger rows (see module docstring).

    ``order`` lists the ordering columns within an account (date order by default).  ``total`` is ``net`` or
    ``expense``.  Each frame (name, lo, hi) adds ``{name}_n``, ``{name}_mean`` and
    ``{name}_std`` (rounded money doubles) for the rows lo..hi around the current one.
    Hidden helpers ``_c`` (cents), ``_other_share`` and ``_blk`` are kept for the detectors.

    The input is read by four branches (group sizes, block sums, halos, rows); with
    ``materialize`` it is checkpointed once first, so upstream parsing and
    cleaning run once and lineage is cut.
    """
    if total not in ("net", "expense"):
        raise ValueError(f"total must be 'net' or 'expense', got {total!r}")
    order_cols = list(order)
    rows = (ledger.withColumn("month", F.trunc("date", "MM"))
            .withColumn("_c", (F.col("amount") * 100).cast("long")))
    if materialize:
        rows = rows.checkpoint(eager=True)
    rows, size = _assign_blocks(rows, order_cols, block_rows, max_hot_groups)
    halo_len = max(-lo for _, lo, _ in frames)

    # Per sub-block partial sums.
    sub = (rows.groupBy(*BLOCK, "month")
           .agg(F.sum("_c").alias("_s"),
                F.count(F.lit(1)).alias("_n"),
                F.sum(F.when(F.col("_c") < 0, F.col("_c")).otherwise(0)).alias("_neg")))
    w_cat_month = Window.partitionBy("account_id", "category", "month")
    w_month = Window.partitionBy("account_id", "month")
    # An account has few sums, however many rows: gathered once, they serve both windows and the block table.
    sub = (spread(sub, size, "account_id")
           .withColumn("_off", F.coalesce(F.sum("_s").over(
               w_cat_month.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .withColumn("_mct", F.sum("_s").over(w_cat_month))
           .withColumn("_mnet", F.sum("_s").over(w_month))
           .withColumn("_mneg", F.sum("_neg").over(w_month))
           .withColumn("_mn", F.sum("_n").over(w_month))
           .withColumn("_mother", F.sum(F.when(F.col("category") == "Other", F.col("_n")).otherwise(0)).over(w_month)))
    month_info = F.struct("_off", "_mct", "_mnet", "_mneg", "_mn", "_mother")
    blocks = sub.groupBy(*BLOCK).agg(F.map_from_entries(F.collect_list(F.struct("month", month_info))).alias("_months"))

    # Halo: the last rows of the category before each block (only split groups have any).
    ord_struct = F.struct(*[F.col(c) for c in order_cols])
    w_tail = Window.partitionBy(*BLOCK).orderBy(*[F.col(c).desc() for c in order_cols])
    tails = (rows.filter(F.col("_split")).withColumn("_rk", F.row_number().over(w_tail))
             .filter(F.col("_rk") <= halo_len)
             .groupBy(*BLOCK)
             .agg(F.array_sort(F.collect_list(F.struct(ord_struct.alias("o"), F.col("_c").alias("c")))).alias("_tail")))
    w_prev = Window.partitionBy(*GROUP).orderBy("_blk").rowsBetween(-halo_len, -1)
    prev = F.array_sort(F.flatten(F.collect_list("_tail").over(w_prev)))
    halos = tails.select(*BLOCK, F.slice(prev, F.greatest(F.size(prev) - halo_len + 1, F.lit(1)), halo_len).alias("_halo"))
    blocks = blocks.join(halos, list(BLOCK), "left")

    w_blk = Window.partitionBy(*BLOCK).orderBy(*order_cols)
    rows = rows.withColumn("_pos", F.row_number().over(w_blk))
    for name, lo, hi in frames:
        w = w_blk.rowsBetween(lo, hi)
        n_in = F.count("_c").over(w)
        s_in = F.coalesce(F.sum(F.col("_c").cast("decimal(38,0)")).over(w), F.lit(0).cast("decimal(38,0)"))
        ss_in = F.coalesce(F.sum(_square(F.col("_c"))).over(w),
                           F.lit(0).cast("decimal(38,0)"))
        rows = rows.withColumn(f"_{name}_nin", n_in).withColumn(f"_{name}_sin", s_in).withColumn(f"_{name}_ssin", ss_in)

    # Last, as it alone needs another order of the rows.
    w_run = Window.partitionBy(*BLOCK, "month").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_run", F.sum("_c").over(w_run))

    # Joined after the windows: a block's months are many times longer than a row, and windows sort and hold rows.
    rows = rows.join(blocks, list(BLOCK), "left")
    for name, lo, hi in frames:
        hsize = F.coalesce(F.size(F.col("_halo")), F.lit(0))
        k = F.least(F.greatest(F.lit(1 - lo) - F.col("_pos"), F.lit(0)), hsize)
        part = F.when(k > 0, F.slice(F.col("_halo"), hsize - k + 1, k))
        hn, hs, hss = _frame_sums(part)
        n = F.col(f"_{name}_nin") + F.coalesce(hn, F.lit(0))
        s = F.col(f"_{name}_sin") + F.coalesce(hs, F.lit(0))
        ss = F.col(f"_{name}_ssin") + F.coalesce(hss, F.lit(0))
        mean_c, std_c = _rounded_stats(n, s, ss)
        rows = (rows.withColumn(f"{name}_n", n)
                .withColumn(f"_{name}_mean_c", mean_c)
                .withColumn(f"_{name}_std_c", std_c)
                .drop(f"_{name}_nin", f"_{name}_sin", f"_{name}_ssin"))

    m = F.col("_months")[F.col("month")]
    budget = budget_lookup(budgets, F.col("category"))
    budget_c = (budget * 100).cast("long")
    mct = m["_mct"]
    out = (rows
           .withColumn("cumulative_category_spend", from_cents(m["_off"] + F.col("_run")))
           .withColumn("monthly_spend_category", from_cents(mct))
           .withColumn("budget", budget)
           .withColumn("budget_utilization",
                       round_ratio(F.abs(mct), F.when(budget_c == 0, F.lit(100)).otherwise(budget_c)))
           .withColumn("_net_total", from_cents(m["_mnet"]))
           .withColumn("_expense_total", from_cents(m["_mneg"]))
           .withColumn("monthly_total_spend", F.col("_net_total" if total == "net" else "_expense_total"))
           .withColumn("_other_share", m["_mother"].cast("double") / m["_mn"].cast("double"))
           .withColumn("other_ratio", round_ratio(m["_mother"], m["_mn"])))
    for name, _, _ in frames:
        mean_c = F.col(f"_{name}_mean_c")
        std_c = F.col(f"_{name}_std_c")
        out = (out.withColumn(f"{name}_mean", mean_c / 100.0)
               .withColumn(f"{name}_std", std_c / 100.0)
               .withColumn(f"{name}_z", round_ratio(F.col("_c") - mean_c,
                                                    F.when(std_c == 0, F.lit(100.0)).otherwise(std_c))))
    drop = ["_months", "_halo", "_pos", "_run", "_split"]
    for name, _, _ in frames:
        drop += [f"_{name}_mean_c", f"_{name}_std_c"]
    return out.drop(*drop)


FEATURE_COLUMNS = (
    "month", "cumulative_category_spend", "monthly_spend_category", "budget", "budget_utilization",
    "monthly_total_spend", "other_ratio", "rolling_mean", "rolling_std", "z_score",
)


def create_features(
    ledger: DataFrame,
    budgets: Mapping[str, Decimal],
    order: str = "date",
    total: str | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_hot_groups: int = DEFAULT_MAX_HOT_GROUPS,
    extra_frames: Sequence[tuple[str, int, int]] = (),
    materialize: bool = True,
) -> DataFrame:
    """The feature stage in one of its two variants.

    ``order='date'``: rows ordered by (date, line_id), net monthly totals.
    ``order='arrival'``: rows in arrival order - statement history by line_id, then
    incoming rows by (landed_at, uid) - with expense-only monthly totals.
    ``total`` overrides the monthly total kind.
    """
    if order == "date":
        ord_cols = ["date", "line_id"]
        total = total or "net"
    elif order == "arrival":
        for c, t in (("landed_at", "timestamp"), ("uid", "string")):
            if c not in ledger.columns:
                ledger = ledger.withColumn(c, F.lit(None).cast(t))
        ledger = ledger.withColumn("_arr", F.when(F.col("line_id").isNull(), 1).otherwise(0))
        ord_cols = ["_arr", "line_id", "landed_at", "uid"]
        total = total or "expense"
    else:
        raise ValueError(f"order must be 'date' or 'arrival', got {order!r}")
    out = compute_features(ledger, budgets, order=ord_cols, total=total,
                           frames=(CURRENT_FRAME, *extra_frames), block_rows=block_rows,
                           max_hot_groups=max_hot_groups, materialize=materialize)
    out = (out.withColumnRenamed("roll_mean", "rolling_mean")
              .withColumnRenamed("roll_std", "rolling_std")
              .withColumnRenamed("roll_z", "z_score")
              .drop("roll_n"))
    return out.drop("_arr") if order == "arrival" else out
