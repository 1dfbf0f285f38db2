"""Text quality without labelled documents.

Simple heuristics vote on each document; none is reliable, and they overlap.
Expectation-maximisation over how often each combination of votes occurs in the
whole corpus estimates how far each heuristic can be trusted.  The resulting
labels train a linear scorer on hashed byte trigrams and text statistics, which
also judges documents on which the heuristics say little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.common import text_of
from spendflow.llm.weak_labels import VoteModel, fit_votes

SYMBOLS = "#*$%&|<>"
ODD_MARK = re.compile(r"""[^\w\s.,;:!?'"()/@+-]""")
#: For each heuristic, the statistic from which it votes "poor" and that up to which it votes "good".
BANDS = {
    "symbols": (0.25, 0.02),  # symbols to a word
    "odd_marks": (0.08, 0.03),  # characters of words that no prose uses
    "capitals": (0.3, 0.1),  # words all in capitals
    "stutter": (0.1, 0.02),  # words that repeat the one before
    "repeated_lines": (0.3, 0.05),  # lines that occurred before
    "shouts": (0.15, 0.03),  # exclamation marks to a word
    "sameness": (0.75, 0.6),  # share of words that occurred before
}
#: Hashed trigrams, and documents used for training with the longest text among them: bounds what the driver holds.
BUCKETS, TRAINING_ROWS, TRAINING_CHARS = 4096, 4000, 8000


def statistics(text: str) -> np.ndarray:
    """One number for each heuristic."""
    words = text.split()
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    n = max(len(words), 1)
    return np.array([
        sum(map(text.count, SYMBOLS)) / n,
        len(ODD_MARK.findall(text)) / max(sum(map(len, words)), 1),
        sum([w.isupper() and len(w) > 1 for w in words]) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        text.count("!") / n,
        1 - len(set(words)) / n,
    ])


def votes_of(stats: np.ndarray) -> np.ndarray:
    """1 for good, -1 for poor, 0 for neither."""
    poor, good = np.array(list(BANDS.values())).T
    return (stats <= good).astype(int) - (stats >= poor).astype(int)


def features(text: str, stats: np.ndarray) -> np.ndarray:
    """Root frequencies of hashed byte trigrams, then each statistic's decile as an indicator, and a constant."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    grams = (raw[:-2] * 31 + raw[1:-1]) * 37 + raw[2:] if len(raw) > 2 else raw[:0]
    counts = np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=BUCKETS)
    steps = np.zeros((len(stats), 11))
    steps[np.arange(len(stats)), np.minimum(stats * 10, 10).astype(int)] = 1
    return np.concatenate([np.sqrt(counts / max(len(grams), 1)), steps.ravel(), [1.0]]).astype(np.float32)


def train(texts: list[str], model: VoteModel, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of the scorer, fitted to the vote model's labels with Adam; zeros without texts."""
    stats = [statistics(t) for t in texts]
    w = np.zeros(BUCKETS + 11 * len(BANDS) + 1)
    if not texts:
        return w
    x = np.array([features(t, s) for t, s in zip(texts, stats, strict=True)])
    y = model.posterior(np.array([votes_of(s) for s in stats]))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        g = x.T @ (y - 1 / (1 + np.exp(-x @ w))) / len(y) - decay * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def votes(texts: pd.Series) -> pd.Series:
    return pd.Series([votes_of(statistics(t)) for t in texts], dtype=object)


def fit_labellers(docs: DataFrame) -> VoteModel:
    """Reliability of the heuristics from the votes on every document with a word."""
    rows = docs.select(text_of().alias("text")).where(r"text rlike '\\S'").groupBy(votes("text").alias("votes")).count().collect()
    rows = sorted((tuple(r["votes"]), r["count"]) for r in rows)  # at most 3 to the power of the heuristics
    return fit_votes(np.array([v for v, _ in rows]).reshape(-1, len(BANDS)), np.array([n for _, n in rows], dtype=float),
                     prior=0.8, right_yes=0.98, right_no=0.25)


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Quality of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Returns ``doc_id``, ``score`` (0 to 1, higher is better) and ``kept``
    (``score`` is at least ``threshold``).  A text without words scores 0.
    The scorer is trained on at most 4,000 documents of at most 8,000
    characters, chosen by a hash of their ids; the labellers' reliability comes
    from all documents.
    """
    model = fit_labellers(docs)
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * TRAINING_ROWS)
    texts = docs.select("doc_id", text_of().alias("text")).where(F.length("text").between(1, TRAINING_CHARS))
    sample = texts.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(TRAINING_ROWS).toPandas()
    weights = docs.sparkSession.sparkContext.broadcast(train(sample["text"].tolist(), model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = weights.value
        for batch in batches:
            yield pd.Series([
                float(1 / (1 + np.exp(-features(t, statistics(t)) @ w))) if t and not t.isspace() else 0.0 for t in batch], dtype=float)

    return docs.select("doc_id", score(text_of()).alias("score")).withColumn("kept", F.col("score") >= threshold)
