"""How to fill sequences, worked out on counts of lengths alone.

A corpus of any size has at most ``capacity`` different lengths, so the plan is
made from their counts in bounded time and memory.  It follows linear grouping:

1.  Large lengths, in falling order, are cut into groups of equally many
    documents, and each group is rounded up to its longest one.  That leaves few
    sizes, for which the fullest combinations are chosen, each used as often as
    its scarcest size allows.
2.  The documents themselves take the places of the rounded sizes; what
    rounding had added becomes free space.
3.  Small documents, longest first, go where they leave the least space.

A plan is a list of runs.  A run says where the documents of one length go that
stand at certain places in the order of that length.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np

#: Groups of large lengths, and the share of a sequence from which a length is large.
GROUPS, LARGE = 512, 1 / 8


@dataclass
class Bins:
    """Sequences from ``start`` on, ``count`` of them, each filled up to ``used``."""

    start: int
    count: int
    used: int


@dataclass(frozen=True)
class Run:
    """Documents of ``length`` ranked ``first`` to ``first + count * each - 1``: ``each`` to a sequence, from ``sequence`` on, at ``offset``."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def fullest(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size to put together to fill ``capacity`` best; sizes fall, the longest left one is in."""
    lead = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[lead]
    # reach[s]: the last size used to reach the sum s, and how many of it.
    reach: dict[int, tuple[int, int]] = {0: (-1, 0)}
    for i in range(lead, len(sizes)):
        most = min(left[i] - (i == lead), room // sizes[i]) if left[i] else 0
        if most:
            for s in list(reach):
                for k in range(1, most + 1):
                    if (t := s + k * sizes[i]) > room:
                        break
                    reach.setdefault(t, (i, k))
        if room in reach:
            break
    best, found = max(reach), [0] * len(sizes)
    found[lead] = 1
    while best:
        i, k = reach[best]
        found[i] += k
        best -= k * sizes[i]
    return found


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every document; ``counts`` says how many there are of each length from 1 to ``capacity``."""
    runs: list[Run] = []
    bins: list[Bins] = []
    placed = dict.fromkeys(counts, 0)
    total = 0

    large = sorted((n for n in counts if n > capacity * LARGE and counts[n]), reverse=True)
    documents = sum(counts[n] for n in large)
    # Each group is a queue of (length, documents), taken from the front, longest first.
    groups: list[list[list[int]]] = [[] for _ in range(GROUPS)]
    seen = 0
    for n in large:
        rest = counts[n]
        while rest:
            g = seen * GROUPS // documents
            take = min(rest, -(-(g + 1) * documents // GROUPS) - seen)
            groups[g].append([n, take])
            seen, rest = seen + take, rest - take
    groups = [g for g in groups if g]
    sizes = [g[0][0] for g in groups]
    left = [sum(k for _, k in g) for g in groups]

    while any(left):
        config = fullest(sizes, left, capacity)
        times = min(n // k for n, k in zip(left, config, strict=True) if k)
        slots = [i for i, k in enumerate(config) for _ in range(k)]
        while times:
            # As many sequences as get the same lengths in every slot; one where a length ends between its slots.
            need = {i: config[i] for i in set(slots)}
            same = min(times, *(max(1, groups[i][0][1] // k) for i, k in need.items()))
            used = 0
            for i in slots:
                n = groups[i][0][0]
                runs.append(Run(n, placed[n], same, 1, total, used))
                placed[n] += same
                used += n
                groups[i][0][1] -= same
                if not groups[i][0][1]:
                    groups[i].pop(0)
            bins.append(Bins(total, same, used))
            total, times = total + same, times - same
        left = [sum(c for _, c in g) for g in groups]

    free: dict[int, list[Bins]] = {}
    for b in bins:
        free.setdefault(capacity - b.used, []).append(b)
    spaces = sorted(free)
    for n in sorted((n for n in counts if n <= capacity * LARGE and counts[n]), reverse=True):
        while placed[n] < counts[n]:
            rest = counts[n] - placed[n]
            at = bisect.bisect_left(spaces, n)
            if at == len(spaces):  # no space left: new sequences, filled with this length
                each = min(capacity // n, rest)
                b = Bins(total, rest // each, 0)
                total += b.count
            else:
                space = spaces[at]
                b = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
                each = min(space // n, rest)
                most = rest // each
                if b.count > most:
                    free.setdefault(space, []).append(Bins(b.start + most, b.count - most, b.used))
                    if space not in spaces:
                        bisect.insort(spaces, space)
                    b = Bins(b.start, most, b.used)
            runs.append(Run(n, placed[n], b.count, each, b.start, b.used))
            placed[n] += b.count * each
            b.used += each * n
            space = capacity - b.used
            if space:
                if space not in free:
                    bisect.insort(spaces, space)
                free.setdefault(space, []).append(b)
    return runs


def sequences(runs: list[Run]) -> int:
    """How many sequences a plan fills."""
    return int(np.max([r.sequence + r.count for r in runs], initial=0))
