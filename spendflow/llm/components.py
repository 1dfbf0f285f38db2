"""Connected classes of a link graph, with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import saved


def classes(links: DataFrame) -> DataFrame:
    """The class of every node that ``links`` (``a``, ``b``) mentions, as (``node``, ``class``).

    A class is named after its smallest node.  In each round a node takes the
    smallest name among its neighbours, then the name that this one has, so
    chains shorten by more than half.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    named = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                  .select("node", F.least("node", "near").alias("class")), "classes")
    while True:
        near = (both.join(named, both["b"] == named["node"]).groupBy("a").agg(F.min("class").alias("near")))
        lower = named.join(near, named["node"] == near["a"]).select(
            "node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jump = named.select(F.col("node").alias("class"), F.col("class").alias("further"))
        step = saved(lower.join(jump, "class").select("node", "old", F.least("class", "further").alias("class")), "classes")
        named = step.select("node", "class")
        if step.where(F.col("old") != F.col("class")).isEmpty():
            return named
