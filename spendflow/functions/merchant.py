"""Merchant descriptor cleaning and ordered keyword categorisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaning rewrites, applied in order after upper-casing.  ``(?U)`` makes
# ``\d`` and ``\s`` Unicode-aware, so no-break spaces and non-ASCII digits count.
CLEAN_STEPS = (
    (r"(?U)\d{4,}", ""),  # store and reference numbers of 4+ digits
    (r"(?U)\s+[A-Z]{2}\z", ""),  # a trailing two-letter province code
    (r"[^A-Z ]", ""),  # everything but A-Z and a plain space
    (r" +", " "),  # collapse space runs
)

DEFAULT_CATEGORY = "Other"


def clean_merchant(merchant: Column) -> Column:
    """Upper-case, strip digit runs, a trailing province, non-letters; collapse and trim.

    NULL stays NULL.  Not idempotent: a second pass may strip another two-letter word.
    """
    out = F.upper(merchant)
    for pattern, repl in CLEAN_STEPS:
        out = F.regexp_replace(out, pattern, repl)
    return F.trim(out)


def categorize(merchant_clean: Column, rules: Sequence[tuple[int, str, str]]) -> tuple[Column, Column]:
    """(category, priority) of the first rule, by priority, whose keyword is a substring.

    ``rules`` are (priority, keyword, category) rows.  A keyword listed twice acts at
    its first priority, which an ordered CASE chain gives for free.  No match, or a
    NULL merchant, gives ``Other`` with a NULL priority.
    """
    ordered = sorted(rules, key=lambda r: r[0])
    category = None
    priority = None
    for prio, keyword, cat in ordered:
        cond = merchant_clean.contains(F.lit(keyword))
        category = F.when(cond, F.lit(cat)) if category is None else category.when(cond, F.lit(cat))
        priority = F.when(cond, F.lit(prio)) if priority is None else priority.when(cond, F.lit(prio))
    if category is None:
        return F.lit(DEFAULT_CATEGORY), F.lit(None).cast("int")
    return category.otherwise(F.lit(DEFAULT_CATEGORY)), priority.otherwise(F.lit(None).cast("int"))
