"""Token ids of a corpus in Parquet files that can be read in part.

Documents stand in ascending order of their ids.  A row holds a document's
tokens as a list and its place in the corpus beside it.  Tokens are dictionary
encoded, which takes two bytes or less for each; numbers that rise from row to
row are stored as differences.  Row groups and pages have fixed sizes, and every
page is indexed, so a reader fetches single documents without the pages around
them, and lengths without any token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.common import chunks, saved, text_of
from spendflow.llm.tokens import Encoder, vocabulary_dir

#: The id that ends a document.
END_OF_DOCUMENT = 0
#: Bytes of a row group, and bytes and rows of a page within it.
ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 64 << 20, 256 << 10, 1000

#: ``part`` is the file's place in the corpus, ``part_start`` the number of tokens before the document in its file.
LAYOUT = "doc_id long, part_start long, n_tokens long, ids array<int>, part int"


def encoded(vocabulary: str | None):
    """A function from batches of (doc_id, text) to batches of ``LAYOUT`` without its last column."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(vocabulary or vocabulary_dir()), np.array([END_OF_DOCUMENT], dtype=np.uint32)
        before = 0
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in chunks(texts):
                ids = [part for text in texts[a:b] for part in (encoder.ids(text), end)]
                lengths = np.array([len(part) + 1 for part in ids[::2]], dtype=np.int64)
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.concatenate(ids).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(a, b - a), pa.array(before + ends - lengths), pa.array(lengths), lists],
                    names=["doc_id", "part_start", "n_tokens", "ids"])
                before += int(ends[-1])

    return encode


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, row_group_bytes: int = ROW_GROUP_BYTES,
                 page_bytes: int = PAGE_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Write the tokens of every document of ``docs`` (``doc_id``, ``text``) to new files in the folder ``path``.

    A document is its tokens and an end mark, so a null or empty text still has
    one.  Null ids come first; repeated rows are written each time; other columns
    are ignored.  ``vocabulary`` is the tokenizer folder, by default the one that
    ``TOKENIZER_DIR`` names on the executors.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    # Rows that share an id (or have none) may be many; the text's hash spreads them over files.
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = ordered.mapInArrow(encoded(vocabulary), LAYOUT.rsplit(",", 1)[0])
    (rows.withColumn("part", F.spark_partition_id()).write
     .option("parquet.writer.version", "PARQUET_2_0")  # differences for numbers, where no dictionary is used
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes).option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_lengths(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``start`` (tokens of all documents before it) of every document; reads no tokens."""
    return placed(spark.read.schema(LAYOUT).parquet(path).drop("ids"))


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents numbered ``first`` to ``last``, both included; of all without them.

    Only row groups and pages that can hold these documents are read.
    """
    rows = spark.read.schema(LAYOUT).parquet(path)
    for bound, condition in ((first, F.col("doc_id") >= F.lit(first)), (last, F.col("doc_id") <= F.lit(last))):
        rows = rows if bound is None else rows.where(condition)
    return rows.select("doc_id", "ids")


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` of a whole folder with ``start`` in place of the columns about files."""
    sizes = saved(rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size")), "file-sizes")
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    return (rows.join(starts, "part").withColumn("start", F.col("file_start") + F.col("part_start"))
            .drop("part", "part_start", "file_start"))


@F.pandas_udf(T.LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of a document's ids as little-endian unsigned 32-bit numbers."""
    return pd.Series([zlib.crc32(np.asarray(i, dtype="<i4").tobytes()) for i in ids], dtype="int64")


def token_file_report(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, read from the files in ``path``."""
    rows = spark.read.schema(LAYOUT).parquet(path)
    return placed(rows.withColumn("ids_crc32", ids_crc32("ids")).drop("ids")).select("doc_id", "start", "n_tokens", "ids_crc32")
