"""Quality rules from how a public tokenizer copes with a text.

A vocabulary splits ordinary prose into few, varied tokens.  Junk needs more
tokens for its characters, falls back to single bytes, or repeats the same
tokens.  What is ordinary differs between languages, so the bands of accepted
values are set for each language from the quartiles of all its documents.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import saved, text_of
from spendflow.llm.tokens import vocabulary_dir

VOCABULARY = "piece_bpe_32k.model"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
#: Texts of fewer words fail, as do those in which more than this percentage of the words repeat in threes.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Measures and the least distance from the quartiles, in parts of the median, at which a value is rejected.
MEASURES = {"chars_per_token": 0.15, "fallback_share": 0.0, "token_entropy": 0.1}
#: Distance from the quartiles in interquartile ranges; and the byte-fallback share that is never rejected.
RANGES, HARMLESS_FALLBACK = 4.0, 0.1
#: Tokens in a stretch, about, over which entropy is taken.  Over a whole text it would fall with the text's length.
STRETCH = 256
#: Keys over which the documents of a language are dealt when they meet its band.
SHARES = 64
STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "chars_per_token double, fallback_share double, token_entropy double, script string")


def repeated_words(words: list[str]) -> int:
    """Words that stand in a run of three which the text holds at least twice."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    w = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    _, pair = np.unique(w[:-1] * len(number) + w[1:], return_inverse=True)
    _, triple, count = np.unique(pair[:-1] * len(number) + w[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[triple] > 1)
    hit = np.zeros(len(words), dtype=bool)
    for i in range(3):
        hit[again + i] = True
    return int(hit.sum())


def repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def script(text: str) -> str:
    """The commonest of a few wide ranges of letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    names = ("latin", "greek-cyrillic", "semitic", "indic", "east-asian")
    kind = np.searchsorted([0x370, 0x590, 0x900, 0x2E80], codes[codes > 64], side="right")
    return names[int(np.bincount(kind, minlength=1).argmax())]


def stretch_entropy(ids: np.ndarray) -> float:
    """Entropy of the tokens as a share of the highest possible, averaged over equal stretches of the whole text."""
    n = len(ids)
    if n < 2:
        return 1.0
    stretches = max(round(n / STRETCH), 1)
    stretch = np.arange(n) * stretches // n
    sizes = np.bincount(stretch)
    token, counts = np.unique(stretch * (int(ids.max()) + 1) + ids, return_counts=True)
    repeats = np.bincount(token // (int(ids.max()) + 1), weights=counts * np.log2(counts))
    return float(np.mean((np.log2(sizes) - repeats / sizes) / np.log2(sizes)))


def token_measures(ids: np.ndarray, is_byte: np.ndarray, chars: int) -> tuple[float, float, float]:
    """Characters to a token, share of byte tokens, and ``stretch_entropy``."""
    n = len(ids)
    return chars / max(n, 1), float(is_byte[ids].mean()) if n else 0.0, stretch_entropy(ids)


def measurer(vocabulary: str | None):
    """A column function from text to a struct of ``STATS``."""

    @F.pandas_udf(STATS)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=os.path.join(vocabulary or vocabulary_dir(), VOCABULARY))
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        is_byte[pieces.piece_to_id("<0x0A>")] = False  # a line end has no other token
        for batch in batches:
            rows = []
            for text in batch:
                words = WORD.findall(text)
                ids = np.array(pieces.encode(text), dtype=np.int64)
                rows.append((len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
                             repeated_words(words), *token_measures(ids, is_byte, len(text)), script(text)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in STATS.split(", ")])

    return measure


def apply_rules(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Rule values and verdict for every document of ``docs`` (``doc_id``, ``text``, ``lang``), one row per input row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or too
    repetitive), the token measures, and ``kept``: not failed, and every measure
    inside the band of the document's language.  A null language is replaced by
    the script of the text.  A null or empty text has no words and fails.  Bands
    come from all documents that don't fail.  ``vocabulary`` is the tokenizer
    folder, by default the one that ``TOKENIZER_DIR`` names on the executors.
    """
    measured = docs.select("doc_id", "lang", measurer(vocabulary)(text_of()).alias("m")).select("doc_id", "lang", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = saved(measured.select("*", F.coalesce("lang", "script").alias("group"), failed.alias("base_failed")), "fertility")

    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"{m}_q") for m in MEASURES]
    bands = stats.where("not base_failed").groupBy("group").agg(*quartiles)
    bands = bands.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    stats = stats.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int"))
    inside = F.lit(True)
    for measure, part in MEASURES.items():
        low, middle, high = (F.col(f"{measure}_q")[i] for i in range(3))
        reach = F.greatest(RANGES * (high - low), part * middle)
        above = F.greatest(high + reach, F.lit(HARMLESS_FALLBACK)) if measure == "fallback_share" else high + reach
        inside = inside & F.col(measure).between(low - reach, above)
    return stats.join(bands, ["group", "share"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", *MEASURES,
        F.when(F.col("base_failed"), False).otherwise(inside).alias("kept"))
