"""Packs the tokens of documents into sequences of fixed length, with hardly any space left over.

Tokenised documents are reduced to lengths.  A plan made from the counts of
lengths (``packing_plan``) says where the first, second, ... document of each
length goes; every document then finds its place from its rank among those of
equal length.  Ranks come from counts for each task, so no task sees all
documents of a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendflow.llm.common import chunks, saved, text_of
from spendflow.llm.packing_plan import plan
from spendflow.llm.tokens import Encoder, vocabulary_dir

#: Tokens in a sequence, and the id that ends a document.
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces_of(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """Piece number, start, length and checksum; all pieces but the first are full."""
    n = len(ids) // 4
    end = n % capacity or capacity
    start = 0
    for piece in range(-(-n // capacity)):
        yield piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])
        start, end = end, end + capacity


def tokenised(docs: DataFrame, capacity: int, vocabulary: str | None) -> DataFrame:
    """One row per piece of every document of ``docs``, in the columns ``PIECES``."""
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary or vocabulary_dir())
        for batch in batches:
            # A few rows at a time: their ids are gone before the next ones come.
            for a, b in chunks(batch["text"].tolist()):
                rows = [(doc_id, *p) for doc_id, text in zip(batch["doc_id"][a:b], batch["text"][a:b], strict=True)
                        for p in pieces_of(encoder.ids(text).tobytes() + end, capacity)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # The id travels as text: a null stays a null, and large ids keep every digit.
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_of().alias("text"))
    cut = texts.mapInPandas(pieces, PIECES.replace("doc_id long", "doc_id string"))
    return cut.withColumn("doc_id", F.col("doc_id").cast("long"))


def pack(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Places every document of ``docs`` (``doc_id``, ``text``) in sequences of ``capacity`` tokens.

    A document is its tokens and an end mark, so a null or empty text still
    takes one place.  Documents longer than a sequence are cut into full pieces
    behind a first one that may be shorter; no other document is cut.  Returns
    one row per piece: ``doc_id``, ``piece``, ``start`` in the document,
    ``length``, ``ids_crc32`` of its ids, ``sequence_id`` and ``offset``.  The
    pieces of a sequence follow each other without a gap.  Repeated rows are
    packed each time.  ``vocabulary`` is the tokenizer folder, by default the
    one that ``TOKENIZER_DIR`` names on the executors.
    """
    spark = docs.sparkSession
    pieces = saved(tokenised(docs, capacity, vocabulary).withColumn("task", F.spark_partition_id()), "pieces")
    counts = saved(pieces.groupBy("length", "task").count(), "piece-counts")
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(
        [(r.length, r.first, r.first + r.count * r.each, r.each, r.sequence, r.offset) for r in plan(by_length, capacity)],
        "length long, first long, until long, each long, sequence long, at long")

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"))
    own = Window.partitionBy("task", "length").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("own", F.row_number().over(own) - 1).join(ahead, ["length", "task"])
    ranked = ranked.withColumn("rank", F.col("ahead") + F.col("own"))
    # At most a few thousand runs, whatever the corpus holds: lengths are bounded by the capacity.
    placed = ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
    within = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
        (F.col("at") + within % F.col("each") * ranked["length"]).alias("offset"))
