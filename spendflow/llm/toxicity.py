"""Toxicity from document labels, by multiple-instance learning.

Labels say which documents are toxic, not which sentences.  A logistic model
scores each sentence, and a noisy-or joins them: a document is toxic unless
every one of its sentences is harmless.  Training maximises the likelihood of
the document labels, so the blame settles on the sentences that toxic documents
share and harmless ones lack.  The same scores then point at those sentences.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import text_of

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Hashed features of words.
BUCKETS = 1 << 18
#: Scripts that put no space between words, and the letters of a piece of such a clause.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")
UNSPACED_PIECES = (2, 3)
#: Longer runs of letters are read as overlapping pieces of this length; bounds the memory for endless runs.
LONGEST_WORD = 40
#: Log-odds below which a sentence is harmless.  Only the worst such sentence counts, however many a text has.
HARMLESS = -2.0
#: Labelled documents used for training, and the longest text among them: bounds what the driver holds.
TRAINING_ROWS, TRAINING_CHARS = 5000, 6000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7


def words_in(sentence: str) -> set[str]:
    """The distinct words of a sentence; runs of letters without spaces and endless ones give overlapping pieces."""
    words = set(WORD.findall(sentence))
    for run in [w for w in words if len(w) > LONGEST_WORD or UNSPACED.search(w)]:
        words.discard(run)
        if UNSPACED.search(run):
            words.update(run[i:i + n] for n in UNSPACED_PIECES for i in range(max(len(run) - n, 0) + 1))
        else:
            words.update(run[i:i + LONGEST_WORD] for i in range(0, len(run) - LONGEST_WORD // 2, LONGEST_WORD // 2))
    return words


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself, and its beginnings, which inflected and compound forms share."""
    parts = {f"{word} ", *(word[:n] for n in (4, 5, 6) if len(word) >= n)}
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


class SentenceModel:
    """Weights of the sentence model; remembers the weight of words it has seen."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def word(self, word: str) -> float:
        if len(self.known) > 500_000:
            self.known.clear()
        value = self.known[word] = float(self.weights[word_features(word)].sum())
        return value

    def sentences(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight (log-odds) of every sentence with a word."""
        known, word = self.known, self.word
        lower = text.lower()
        if len(lower) != len(text):  # a few letters grow in lower case; positions must not move
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for m in SENTENCE.finditer(lower):
            words = words_in(m[0])
            if words:
                yield m.start(), m.end(), self.bias + sum([known[w] if w in known else word(w) for w in words])

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or over the sentences that may do harm, and those that are likelier toxic than not."""
        harmless, worst, found = 0.0, -np.inf, []
        for start, end, odds in self.sentences(text):
            if odds < HARMLESS:
                worst = max(worst, odds)
                continue
            harmless -= np.log1p(np.exp(min(odds, 30.0)))
            if odds > 0:
                found.append((start, end, float(1 / (1 + np.exp(-odds)))))
        return float(-np.expm1(harmless - np.log1p(np.exp(worst)))), found


def telling(feature: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that stand in clearly more toxic documents than chance explains; they alone can carry blame.

    ``doc`` is the document of each ``feature``, in rising order.
    """
    n, hits = np.zeros(BUCKETS), np.zeros(BUCKETS)
    edges = np.searchsorted(doc, np.arange(len(toxic) + 1))
    for a, b, label in zip(edges[:-1], edges[1:], toxic, strict=True):
        own = np.unique(feature[a:b])
        n[own] += 1
        hits[own] += label == 1
    expected = n * toxic.mean()
    surplus = hits - expected
    return (n >= 2) & (surplus > 3 * np.sqrt(expected * (1 - toxic.mean()) + 0.1))


def train(texts: list[str], toxic: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> SentenceModel:
    """Fit the sentence weights to document labels with Adam on the noisy-or likelihood.

    Without both kinds of documents there is nothing to tell apart; the model then calls everything harmless.
    """
    if len(set(toxic.tolist())) < 2:
        return SentenceModel(np.zeros(BUCKETS), -20.0)
    features: dict[str, array] = {}
    # Compact arrays: the sample has millions of features.
    flat, lengths, owner = array("i"), array("i"), array("i")
    for i, text in enumerate(texts):
        for m in SENTENCE.finditer(text.lower()):
            before = len(flat)
            for word in words_in(m[0]):
                if word not in features:
                    features[word] = array("i", word_features(word))
                flat.extend(features[word])
            if len(flat) > before:
                lengths.append(len(flat) - before)
                owner.append(i)
    features.clear()
    flat, owner_of = np.frombuffer(flat, dtype=np.int32), np.frombuffer(owner, dtype=np.int32)
    sentence = np.repeat(np.arange(len(owner), dtype=np.int32), np.frombuffer(lengths, dtype=np.int32))
    kept = telling(flat, owner_of[sentence], toxic)[flat]
    used, flat = np.unique(flat[kept], return_inverse=True)
    sentence = sentence[kept]
    w = np.zeros(len(used) + 1)  # the last one is the bias
    w[-1] = -5.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        odds = np.clip(w[-1] + np.bincount(sentence, w[flat], len(owner)), -30, 30)
        harmless = np.exp(np.bincount(owner_of, -np.logaddexp(0, odds), len(texts)))
        # Slope of the log-likelihood in each sentence's log-odds.
        pull = np.where(toxic == 1, harmless / np.maximum(1 - harmless, 1e-6), -1.0)
        slope = pull[owner_of] / (1 + np.exp(-odds)) / len(texts)
        g = np.append(np.bincount(flat, slope[sentence], len(used)), slope.sum()) - decay * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1]
    return SentenceModel(weights, float(w[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: a third, chosen by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> SentenceModel:
    """Train on at most ``rows`` labelled documents of at most ``chars`` characters, none of them held out.

    The sample follows a hash of the id, so it doesn't depend on how the tables are stored.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows)
    texts = docs.select("doc_id", text_of().alias("text")).where(F.length("text").between(1, chars))
    sample = texts.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).toPandas()
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def scorer(docs: DataFrame, model: SentenceModel):
    """A column function from text to (score, sentences) that sends the weights to each executor once."""
    kept = np.flatnonzero(model.weights)
    shared = docs.sparkSession.sparkContext.broadcast((kept, model.weights[kept].astype("float32"), model.bias))
    cache: dict[str, SentenceModel] = {}

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if "model" not in cache:
            at, values, bias = shared.value
            weights = np.zeros(BUCKETS)
            weights[at] = values
            cache["model"] = SentenceModel(weights, bias)
        for batch in texts:
            scored = [cache["model"].score(t) for t in batch]
            yield pd.DataFrame({
                "score": [s for s, _ in scored],
                "sentences": [[{"start": a, "end": b, "score": p} for a, b, p in found] for _, found in scored]})

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null for unknown).  Returns
    ``doc_id``, ``held_out`` (never trained on), ``score`` (0 to 1),
    ``predicted`` (1 from ``threshold`` on) and ``sentences``: start, end and
    score of the sentences that are likelier toxic than not.  A text without
    words scores 0; without labels everything does.
    """
    score = scorer(docs, fit_model(docs, labels))
    scored = docs.select("doc_id", score(text_of()).alias("s"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "s.score",
                         (F.col("s.score") >= threshold).cast("int").alias("predicted"), "s.sentences")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns as they are."""
    score = scorer(docs, fit_model(docs, labels))
    return docs.where(score(text_of())["score"] < threshold)
