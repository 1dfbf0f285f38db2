"""Runs of repeating words, found while a text grows.

A run is a stretch of words that repeats with a period, at least twice over, and
cannot be made longer.  Words that get stuck in a loop, pasted lists and menus
leave such runs.

Every completed block of 1, 2, 4, ... words becomes a catcher.  A word that is
appended completes one suffix of each of these lengths.  The suffix of b words is
compared with the catchers that lie 2b - 1 to 4b - 2 words back, which are always
two: any square with such a period has a whole block in its first half.  A match
is extended to both sides, and counts once it spans two periods.  Squares with
the same extent are one run, named after its shortest period.  The work grows
with the words times the logarithm of their number, or its square for texts that
are nothing but repetition.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import chunks, text_of
from spendflow.llm.near_duplicates import mixed

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: The fewest words of a run.
LEAST_WORDS = 12
#: Words appended at once; bounds the arrays that this takes.
STRETCH = 1 << 18
#: Primes and bases of the two sums that stand for stretches of any length.
PRIMES, BASES = (2_147_483_647, 2_147_483_629), (1_103_515_245, 1_299_709_321)
#: Candidates: where a catcher stands, its distance to the repetition, and the words that agree before and from it.
CANDIDATE = [("at", "i8"), ("period", "i8"), ("left", "i8"), ("right", "i8")]


def rows(dtype: list, **columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(next(iter(columns.values()))), dtype=dtype)
    for name, values in columns.items():
        out[name] = values
    return out


class Sums:
    """Running sums of a growing sequence, to compare any two stretches of it in constant time."""

    def __init__(self, prime: int, base: int):
        self.prime, self.base = np.uint64(prime), base
        self.sums, self.powers = np.zeros(1, np.uint64), np.ones(1, np.uint64)

    def append(self, values: np.ndarray) -> None:
        # powers[i] is base ** i: those up to the new end come from the known ones.
        n, powers = len(self.sums) + len(values), self.powers
        while len(powers) < n:
            step = np.uint64(pow(self.base, len(powers), int(self.prime)))
            powers = np.concatenate([powers, powers[:n - len(powers)] * step % self.prime])
        self.powers = powers
        terms = values % self.prime * powers[len(self.sums) - 1:n - 1] % self.prime
        self.sums = np.concatenate([self.sums, (np.cumsum(terms, dtype=np.uint64) + self.sums[-1]) % self.prime])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches that start at ``a`` and ``b`` (further on) agree."""
        one = (self.sums[a + length] + self.prime - self.sums[a]) % self.prime * self.powers[b - a] % self.prime
        return one == (self.sums[b + length] + self.prime - self.sums[b]) % self.prime


class Catchers:
    """The runs of a growing sequence of numbers."""

    def __init__(self, least: int = LEAST_WORDS, longest_period: int | None = None):
        self.least, self.longest_period, self.size = least, longest_period, 0
        self.sums = [Sums(*p) for p in zip(PRIMES, BASES, strict=True)]
        #: For each block length 2**k, the position of the first kept window and the windows' names.
        self.windows: list[tuple[int, np.ndarray]] = []
        self.open = np.zeros(0, CANDIDATE)
        self.found: list[np.ndarray] = []

    def append(self, numbers: np.ndarray) -> None:
        values = mixed(numbers.astype(np.int64).view(np.uint64) + np.uint64(1))
        self.size += len(numbers)
        for s in self.sums:
            s.append(values)
        new, k = [self.open, self.caught(0, values)], 1
        while (2 << k) - 1 <= min(self.size // 2, self.longest_period or self.size):
            new.append(self.caught(k, values))
            k += 1
        # Later suffixes look back over less than six blocks, and the next level starts from eight blocks at most.
        for k, (offset, names) in enumerate(self.windows):
            done = max(len(names) - (8 << k), 0)
            self.windows[k] = (offset + done, names[done:])
        self.extend(np.concatenate(new))

    def caught(self, k: int, values: np.ndarray) -> np.ndarray:
        """Matches of the catchers of length 2**k with the suffixes that new words (``values``) complete."""
        b = 1 << k
        if k == len(self.windows):
            self.windows.append((0, np.zeros(0, np.uint64)))
        offset, names = self.windows[k]
        start = offset + len(names)
        if k == 0:
            fresh = values
        else:
            low_offset, low = self.windows[k - 1]
            first = low[start - low_offset:self.size - b + 1 - low_offset]
            second = low[start - low_offset + b // 2:self.size - b + 1 - low_offset + b // 2]
            fresh = mixed(first * np.uint64(3) + second)
        names = np.concatenate([names, fresh])
        t = np.arange(start, start + len(fresh))
        nearest = (t - 2 * b + 1) // b * b
        found = []
        for s in (nearest, nearest - b):
            hit = s >= 0
            at, again = s[hit], t[hit]
            same = names[at - offset] == names[again - offset]
            at, again = at[same], again[same]
            # Where the block before repeats at the same distance, its match reaches over this one.
            led = at >= b
            led[led] = names[at[led] - b - offset] == names[again[led] - b - offset]
            found.append(rows(CANDIDATE, at=at[~led], period=(again - at)[~led]))
        self.windows[k] = (offset, names)
        return np.concatenate(found)

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or before them, up to ``most``."""
        n = np.zeros(len(a), dtype=np.int64)
        for step in (1 << i for i in reversed(range(int(most.max(initial=0)).bit_length()))):
            may = np.flatnonzero(n + step <= most)
            x, y = (a[may] - n[may] - step, b[may] - n[may] - step) if back else (a[may] + n[may], b[may] + n[may])
            same = self.sums[0].equal(x, y, step)
            same[same] = self.sums[1].equal(x[same], y[same], step)
            n[may[same]] += step
        return n

    def extend(self, c: np.ndarray) -> None:
        """Extend candidates as far as the text goes; those that end before it does are settled."""
        new = c["right"] == 0
        c["left"][new] = self.reach(c["at"][new], (c["at"] + c["period"])[new], c["at"][new], back=True)
        again = c["at"] + c["period"]
        c["right"] += self.reach(c["at"] + c["right"], again + c["right"], self.size - again - c["right"])
        ended = again + c["right"] < self.size
        self.found.append(self.squares(c[ended]))
        self.open = c[~ended]

    def squares(self, c: np.ndarray) -> np.ndarray:
        """Candidates that span two periods and enough words, as (start, end, period)."""
        length = c["left"] + c["period"] + c["right"]
        c, length = (x[length >= np.maximum(2 * c["period"], self.least)] for x in (c, length))
        start = c["at"] - c["left"]
        return np.stack([start, start + length, c["period"]], axis=1)

    def runs(self) -> np.ndarray:
        """(start, end, period) of every run so far, by start and period."""
        every = np.concatenate([*self.found, self.squares(self.open)])
        every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
        # A run shows up with its period and the multiples of it that fit in twice.
        first = np.ones(len(every), dtype=bool)
        first[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
        every = every[first]
        return every[np.lexsort((every[:, 2], every[:, 0]))]


def collapsed(texts: list[str], least: int = LEAST_WORDS) -> Iterator[tuple[list[dict], str]]:
    """Every text's runs, and its words without the repetitions."""
    number = defaultdict(count().__next__)
    words = [WORD.findall(t) for t in texts]
    # A number of its own ends every text, so no run crosses from one to the next.
    ids = np.concatenate([np.array([*map(number.__getitem__, w), -i], dtype=np.int64) for i, w in enumerate(words, 1)])
    catchers = Catchers(least, max(map(len, words)) // 2)
    for a in range(0, len(ids), STRETCH):
        catchers.append(ids[a:a + STRETCH])
    start, end, period = catchers.runs().T
    edges = np.bincount(start + period, minlength=len(ids) + 1) - np.bincount(end, minlength=len(ids) + 1)
    kept = np.cumsum(edges) == 0
    first = np.cumsum([0, *(len(w) + 1 for w in words)])
    owner = np.searchsorted(start, first)
    for i, own in enumerate(words):
        a, b, at = owner[i], owner[i + 1], first[i]
        if a < b:
            own = [w for w, keep in zip(own, kept[at:at + len(own)], strict=True) if keep]
        spans = zip((start[a:b] - at).tolist(), (end[a:b] - start[a:b]).tolist(), period[a:b].tolist(), strict=True)
        yield [{"start": s, "length": n, "period": p} for s, n, p in spans], " ".join(own)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every document of ``docs`` (``doc_id``, ``text``), one row per input row.

    Words are what stands between ASCII white space, numbered from 0.  Returns
    ``doc_id``, ``runs`` (start, length and period in words, by start and period;
    of at least ``least`` words and two periods) and ``collapsed``: the words that
    no run repeats, joined by one space.  Of a run its first period stays.  A null
    or empty text has no runs and collapses to an empty one; repeated rows and
    null ids are reported as they come; other columns are ignored.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            done = [one for a, b in chunks(texts) for one in collapsed(texts[a:b], least)]
            yield pd.DataFrame(done, columns=["runs", "collapsed"])

    return docs.select("doc_id", found(text_of()).alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """``find_runs`` with the longest run spelt out, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"))))
    written = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))), "")
    found = find_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                                   F.sha2(written, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("longest.rank")
    return found.select("doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
                        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
