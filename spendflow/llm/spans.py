"""Positions of pattern matches, found with SQL functions alone.

SQL returns what a pattern matched but not where.  The text between the matches
comes from ``split`` with the same pattern, so lengths added up in turn give
every start and end, counted in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items after which a growing list is closed and a new one begun.
BLOCK_ITEMS = 256


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern``, as an array of strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def in_blocks(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Folds ``items`` into (``at``, ``out``), where a step adds to the list ``out``; returns the same, with a list of lists.

    A growing list is copied at every step, so it is closed after each block of
    items, and time stays in proportion to the items.
    """
    def block(acc: Column, first: Column) -> Column:
        own = F.aggregate(F.slice(items, first + 1, BLOCK_ITEMS), F.struct(acc["at"].alias("at"), start["out"].alias("out")), step)
        return bound(own, lambda o: F.struct(o["at"].alias("at"), F.concat(acc["out"], F.array(o["out"])).alias("out")))

    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK_ITEMS))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(firsts, F.struct(start["at"].alias("at"), F.slice(F.array(start["out"]), 1, 0).alias("out")), block)


def located(text: Column, found: Column, pattern: str) -> Column:
    """``found`` (the ``matches`` of ``pattern``) as an array of (start, end, value, before).

    ``before`` holds up to 40 characters in front of the match, back to the
    match before it.  A text without a match is not split.
    """
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = (start + F.length(pair["value"])).cast("int")
        span = F.struct(start.cast("int").alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.substring(pair["gap"], -40, 40).alias("before"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    # The text behind the last match has no value beside it.
    with_value = F.slice(pairs, F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    spans = bound(with_value, lambda items: F.flatten(in_blocks(items, start, step)["out"]))
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with an asterisk for every character of the ``spans``, which are sorted by start and may overlap."""
    def block(acc: Column, first: Column) -> Column:
        # The block's stretch of text is cut out once, and its pieces from that.
        own = F.slice(spans, first + 1, BLOCK_ITEMS)
        stop = F.greatest(acc["at"], F.array_max(F.transform(own, lambda s: s["end"])))

        def hidden(stretch: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                start = F.greatest(s["start"], inner["at"])
                end = F.greatest(s["end"], start)
                clear = F.substr(stretch, inner["at"] - acc["at"] + 1, start - inner["at"])
                return F.struct(end.alias("at"), F.concat(inner["out"], F.array(clear, F.repeat(F.lit("*"), end - start))).alias("out"))

            start = F.struct(acc["at"].alias("at"), F.array().cast("array<string>").alias("out"))
            return F.aggregate(own, start, step, lambda inner: F.array_join(inner["out"], ""))

        return F.struct(stop.alias("at"), F.concat(acc["out"], F.array(
            bound(F.substr(text, acc["at"] + 1, stop - acc["at"]), hidden))).alias("out"))

    firsts = F.when(F.size(spans) > 0, F.sequence(F.lit(0), F.size(spans) - 1, F.lit(BLOCK_ITEMS))).otherwise(F.array().cast("array<int>"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(firsts, start, block, lambda acc: F.concat(F.array_join(acc["out"], ""), F.substr(text, acc["at"] + 1)))


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind); ``rank`` orders the kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


#: The type of what ``tagged`` returns.
TAGGED = "array<struct<start:int,rank:int,end:int,kind:string>>"
