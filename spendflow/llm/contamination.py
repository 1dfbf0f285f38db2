"""Benchmark passages in training documents, found by winnowing.

A text's fingerprints are the smallest hash of a few consecutive words in every
window of a fixed length.  Two texts that share a window of words pick the same
hash from it, so documents and benchmark items that share 13 words in a row
always meet on a fingerprint.  Documents that meet none are done.  In the others
every run of 13 words is looked up, which extends the hits to the exact words
that a benchmark text covers.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import saved, text_of, without_rows

#: Words that a document must share with an item in a row, and words in a hashed run.
WINDOW_WORDS, GRAM_WORDS = 13, 6
#: Share of a document's words, one in so many, from which it counts as contaminated.
CONTAMINATED_SHARE = 20
#: Everything but letters and digits, and letters beyond ASCII, separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGS = "array<bigint>"


def words_of(column: str = "text") -> Column:
    """Words of a text, A to Z in lower case."""
    return F.array_remove(F.split(F.translate(text_of(column), ascii_uppercase, ascii_lowercase), SEPARATOR), "")


def runs(words: str, length: int) -> Column:
    """A hash for each run of ``length`` words, in order; none for a shorter text."""
    last = F.size(words) - length + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, length)))
                  ).otherwise(F.array().cast(LONGS))


def fingerprints(grams: str) -> Column:
    """The smallest of every ``WINDOW_WORDS - GRAM_WORDS + 1`` neighbouring hashes, each once."""
    width = WINDOW_WORDS - GRAM_WORDS + 1
    last = F.size(grams) - width + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(grams, i, width))))
                  ).otherwise(F.array().cast(LONGS))


def numbered(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_of().alias("text"))


def winnowed(table: DataFrame, key: str) -> DataFrame:
    """(``key``, ``print``) for every fingerprint of ``table`` (``key``, ``words``)."""
    grams = table.select(key, runs("words", GRAM_WORDS).alias("grams"))
    return grams.select(key, F.explode(fingerprints("grams")).alias("print"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of every document of ``docs`` (``doc_id``, ``text``) stands in ``items`` (``item_id``, ``text``).

    A window is 13 consecutive words of an item, or a whole shorter item.  A
    document word within any occurrence of a window is hit.  Returns one row per
    input row: ``doc_id``, ``row`` (its number in ``docs``), ``n_words``,
    ``n_hit``, ``item_ids`` (sorted as strings, each once) and ``contaminated``:
    whether a hit exists and at least one word in twenty is hit.  Texts without
    words (null or empty) hit nothing and cannot be hit.
    """
    asked = saved(items.select(F.col("item_id").cast("string").alias("item_id"), words_of().alias("words"))
                  .where(F.size("words") > 0), "benchmark-words")
    # At most twelve lengths below that of a window, and none in a benchmark of ordinary questions.
    short = sorted(r[0] for r in asked.select(F.size("words")).where(F.size("words") < WINDOW_WORDS).distinct().collect())
    windows = None
    for length in (WINDOW_WORDS, *short):
        own = asked if length == WINDOW_WORDS else asked.where(F.size("words") == length)
        part = own.select("item_id", F.explode(runs("words", length)).alias("window")).distinct()
        windows = part if windows is None else windows.union(part)
    windows = saved(windows, "benchmark-windows")

    texts = numbered(docs)
    worded = texts.select("row", words_of().alias("words"))
    prints = winnowed(asked.select("item_id", "words"), "item_id").select("print").distinct()
    met = winnowed(worded, "row").join(prints, "print").select("row")
    for length in short:
        # A short item has no full window, so its hash is looked up among all runs of its length.
        own = asked.where(F.size("words") == length).select(F.xxhash64("words").alias("window")).distinct()
        met = met.union(worded.select("row", F.explode(runs("words", length)).alias("window")).join(own, "window").select("row"))
    met = saved(met.distinct().withColumn("met", F.lit(True)), "benchmark-candidates")

    joined = texts.join(met, "row", "left").select("doc_id", "row", "met", words_of().alias("words"))
    searched = saved(joined.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), *[
        F.when(F.col("met"), runs("words", n)).alias(f"runs_{n}")
        for n in (WINDOW_WORDS, *short)]), "document-runs")
    hits = None
    for length in (WINDOW_WORDS, *short):
        found = (searched.select("row", F.posexplode(f"runs_{length}").alias("start", "window")).join(windows, "window")
                 .select("row", "item_id", F.struct("start", (F.col("start") + length).alias("end")).alias("span")))
        hits = found if hits is None else hits.union(found)
    per_row = hits.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("spans"),
                                      F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    counted = searched.select("doc_id", "row", "n_words").join(
        per_row.select("row", covered("spans").alias("n_hit"), "item_ids"), "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.select(
        "doc_id", "row", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"))


def covered(spans: str) -> Column:
    """How many places the sorted ``spans`` cover together."""
    def step(acc: Column, s: Column) -> Column:
        new = F.greatest(s["end"] - F.greatest(s["start"], acc["reach"]), F.lit(0))
        return F.struct(F.greatest(acc["reach"], s["end"]).alias("reach"), (acc["n"] + new).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")), step, lambda acc: acc["n"])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the items counted and digested."""
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, all columns as they are.

    ``docs`` should be a stored table, whose rows come in the same order each time.
    """
    return without_rows(docs, contamination(docs, items).where("contaminated").select("row"))
