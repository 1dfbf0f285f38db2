"""Main text of web pages, by a linear-chain conditional random field over their leaf blocks.

Every block is article text or not.  Its features are the enclosing tags with
the words of their classes and the look of its text; a second set of weights
says how likely neighbours agree.  The model is trained on labelled pages, and
the best labelling of a page is found with Viterbi's algorithm.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import text_of
from spendflow.llm.labelled_pages import labelled
from spendflow.llm.page_blocks import Block, blocks

BUCKETS, TRAINING_PAGES = 1 << 14, 600


def feature_names(block: Block) -> set[str]:
    n = len(block.text)
    return {
        *block.path, "always", f"in {block.path[-1] if block.path else ''}",
        f"linked {min(4 * block.linked // n, 4)}", f"long {min(n.bit_length(), 9)}", f"ends {block.text[-1] in '.!?:;'}"}


def hashed(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


class Field:
    """Log-odds of each feature for article text, and ``change[a, b]`` for label b after label a."""

    def __init__(self, weights: np.ndarray, change: np.ndarray):
        self.weights, self.change, self.known = weights, change, {}

    def odds(self, block: Block) -> float:
        """Evidence for article text, remembered for blocks with equal surroundings."""
        known, total = self.known, 0.0
        for name in feature_names(block):
            if name not in known:
                if len(known) > 100_000:
                    known.clear()
                known[name] = float(self.weights[hashed(name)])
            total += known[name]
        return total

    def decode(self, page: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (nn, ny), (yn, yy) = self.change.tolist()
        no = yes = 0.0
        back: list[tuple[bool, bool]] = []
        for i, block in enumerate(page):
            if i:
                back.append((yes + yn > no + nn, yes + yy > no + ny))
                no, yes = max(no + nn, yes + yn), max(no + ny, yes + yy)
            yes += self.odds(block)
        labels = [yes > no] if page else []
        for came_from_no, came_from_yes in reversed(back):
            labels.append(came_from_yes if labels[-1] else came_from_no)
        return labels[::-1]


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = 120, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of the labels; all pages pass the forward and backward recursions side by side."""
    pages = [p for p in pages if p[0]]
    width = max(len(p) for p, _ in pages)
    real = np.array([[i < len(p) for i in range(width)] for p, _ in pages])
    truth = np.array([[i < len(y) and y[i] for i in range(width)] for _, y in pages]).astype(int)
    ids, at = [], []
    for k, (page, _) in enumerate(pages):
        for i, block in enumerate(page):
            own = [hashed(f) for f in feature_names(block)]
            ids += own
            at += [k * width + i] * len(own)
    feature, place = np.array(ids), np.array(at)
    w, change = np.zeros(BUCKETS), np.zeros((2, 2))
    state = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(change), np.zeros_like(change)]
    both = real[:, 1:] & real[:, :-1]
    seen = np.array([[(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        odds = np.bincount(place, w[feature], real.size).reshape(real.shape)
        score = np.stack([np.zeros_like(odds), odds], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for i in range(1, width):
            ahead[:, i] = np.where(real[:, i, None], np.logaddexp(*(ahead[:, i - 1, a, None] + change[a] for a in (0, 1))) + score[:, i], ahead[:, i - 1])
        for i in range(width - 2, -1, -1):
            after = behind[:, i + 1] + score[:, i + 1]
            behind[:, i] = np.where(real[:, i + 1, None], np.logaddexp(*(after[:, b, None] + change[:, b] for b in (0, 1))), 0.0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        yes = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
        pair = ahead[:, :-1, :, None] + change + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(pair, 0)) * both[:, :, None, None]).sum(axis=(0, 1))
        slopes = (np.bincount(feature, (truth * real - yes).ravel()[place], BUCKETS) / len(pages) - decay * w,
                  (seen - expected) / len(pages) - decay * change)
        for k, (target, g) in enumerate(zip((w, change), slopes, strict=True)):
            state[2 * k] = 0.9 * state[2 * k] + 0.1 * g
            state[2 * k + 1] = 0.999 * state[2 * k + 1] + 0.001 * g * g
            target += rate * (state[2 * k] / (1 - 0.9 ** step)) / (np.sqrt(state[2 * k + 1] / (1 - 0.999 ** step)) + 1e-8)
    return Field(w, change)


def fit_field(pages: list[tuple[str, set[str]]] | None = None) -> Field:
    """Train on pages given with the texts of their article blocks, by default on the made-up ones."""
    examples = []
    for html, article in pages or labelled(TRAINING_PAGES):
        found = blocks(html)
        examples.append((found, [b.text in article for b in found]))
    return train(examples)


def main_text(pages: DataFrame, labelled_pages: list[tuple[str, set[str]]] | None = None) -> DataFrame:
    """The article text of every page of ``pages`` (``page_id``, ``url``, ``html``), one row per input row.

    Returns ``page_id``, ``url``, ``text`` (article blocks in page order, a line
    to each) and ``n_chars``.  A null or empty page, or one without an article,
    gives the empty text.  Repeated rows are read each time; other columns are ignored.
    """
    field = fit_field(labelled_pages)
    kept = np.flatnonzero(field.weights)
    shared = pages.sparkSession.sparkContext.broadcast((kept, field.weights[kept], field.change))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values, change = shared.value
        weights = np.zeros(BUCKETS)
        weights[at] = values
        model = Field(weights, change)
        for batch in batches:
            texts = []
            for html in batch:
                page = blocks(html)
                texts.append("\n".join([b.text for b, keep in zip(page, model.decode(page), strict=True) if keep]))
            yield pd.Series(texts, dtype=object)

    return pages.select("page_id", "url", extract(text_of("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
