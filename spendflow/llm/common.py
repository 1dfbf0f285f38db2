"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.sources.sinks import job_dir

#: Characters of text that a Python worker handles at once; bounds the arrays it builds.
CHUNK_CHARS = 1_000_000


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``sf_dir``."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def text_of(column: str = "text") -> Column:
    """The text of a row; a null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs no more than the
    tasks it ran, and values such as generated row numbers stay as they are.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chunks(texts: list[str], most: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``most`` characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column of row numbers, under a name it doesn't have yet."""
    name = "row"
    taken = {c.lower() for c in docs.columns}  # Spark doesn't tell names apart by case
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def only_rows(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose number is in ``rows`` (``row``), all columns as they are."""
    numbered, name = numbered_rows(docs)
    return numbered.join(rows.withColumnRenamed("row", name), name, how).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number isn't in ``rows`` (``row``), all columns as they are."""
    return only_rows(docs, rows, "left_anti")
