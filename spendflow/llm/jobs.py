"""The text operators applied to whole tables; each job takes the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.llm.common import read
from spendflow.llm.contamination import contamination_report
from spendflow.llm.fertility import apply_rules
from spendflow.llm.near_duplicates import near_duplicates
from spendflow.llm.packing import pack
from spendflow.llm.page_text import main_text
from spendflow.llm.personal_data import personal_data_report
from spendflow.llm.secret_scan import secret_report
from spendflow.llm.token_files import token_file_report, write_tokens
from spendflow.llm.toxicity import score_toxicity
from spendflow.llm.weak_quality import score_quality
from spendflow.llm.web_archive import archive_round_trip
from spendflow.llm.whitening import whiten
from spendflow.sources.sinks import job_dir


def linked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, with weak parts that complement each other."""
    return secret_report(read(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack(read(spark, sf_dir, "documents"))


def weakly_labelled_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt without labels."""
    return score_quality(read(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read(spark, sf_dir, "documents"))


def toxic_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, and the sentences behind it."""
    return score_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read(spark, sf_dir, "documents")).drop("row")


def tokenizer_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules on how a public tokenizer splits every document."""
    return apply_rules(read(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    return archive_round_trip(read(spark, sf_dir, "pages"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination_report(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(read(spark, sf_dir, "pages"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most."""
    return whiten(read(spark, sf_dir, "embeddings"))


def token_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tokens of every document written to files, and a report read back from them."""
    path = f"{out_dir or job_dir(spark, 'token-files')}/tokens"
    write_tokens(read(spark, sf_dir, "documents"), path)
    return token_file_report(spark, path)
