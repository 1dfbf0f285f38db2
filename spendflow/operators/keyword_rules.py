"""Keyword rules as a table, for rule sets too large for one expression.

A keyword is looked up by one short letter group of its own, the one that the fewest
merchants contain.  So a merchant meets only rules it shares a rare group with, and
never the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_LETTERS = 3


def _groups(text: Column, letters: int) -> Column:
    """Every stretch of that many letters."""
    starts = F.sequence(F.lit(1), F.length(text) - (letters - 1))
    return F.when(F.length(text) >= letters, F.transform(starts, lambda i: F.substr(text, i, F.lit(letters)))).otherwise(
        F.array().cast("array<string>"))


def first_rules(merchants: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule with the smallest priority whose keyword is part of the name, for each distinct ``merchant_clean``.

    Names that no keyword matches are left out.  ``rules`` has ``priority``, ``keyword`` and
    ``category``.  An empty keyword matches every name, a NULL one none.
    """
    names = merchants.select("merchant_clean").filter(F.col("merchant_clean").isNotNull()).distinct()
    words = rules.filter(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        F.min(F.struct("priority", "category")).alias("rule"))
    # Keywords shorter than a letter group are their own group.
    name = F.col("merchant_clean")
    parts = F.concat(F.array(F.lit("")), *[_groups(name, n) for n in range(1, GROUP_LETTERS + 1)])
    held = names.select("merchant_clean", F.explode(F.array_distinct(parts)).alias("letters"))
    common = held.groupBy("letters").agg(F.count(F.lit(1)).alias("names"))  # as many rows as there are letter groups

    word = F.col("keyword")
    own = F.when(F.length(word) < GROUP_LETTERS, F.array(word)).otherwise(_groups(word, GROUP_LETTERS))
    index = (words.select("keyword", "rule", F.explode(F.array_distinct(own)).alias("letters"))
             .join(common, "letters", "left")
             .groupBy("keyword").agg(F.first("rule").alias("rule"),
                                     F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "letters")).alias("rare"))
             .filter("rare.names > 0").select("keyword", "rule", F.col("rare.letters").alias("letters")))
    return (held.join(index, "letters").filter(name.contains(word))
            .groupBy("merchant_clean").agg(F.min("rule").alias("rule"))
            .select("merchant_clean", "rule.priority", "rule.category"))
