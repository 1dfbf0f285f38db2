"""Singular values and right singular vectors of a small upper triangular matrix.

Householder reflections make the matrix bidiagonal.  The differential qd
algorithm with shifts (dqds) then finds the singular values to high relative
accuracy, since it only ever adds positive numbers.  Vectors come from twisted
factorisations of the tridiagonal matrix that belongs to the bidiagonal one.
"""

from __future__ import annotations

import numpy as np

EPSILON, TINY = np.finfo(float).eps, np.finfo(float).tiny


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and ``v`` of a bidiagonal b, where transpose(r) r = v transpose(b) b transpose(v)."""
    a, n = r.astype(float).copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(u)
        return u / norm if norm else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def dqds(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, in falling order."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above]
    found, shifted, guess = [], 0.0, 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPSILON ** 2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e = e[:len(q) - 1]
            guess = 0.0
            continue
        # One step; a shift beyond the smallest value shows as a negative number, and is tried again smaller.
        new_q, new_e, d = [], [], q[0] - guess
        for qi, ei in zip(q[1:], e, strict=True):
            top = d + ei
            ratio = qi / top if top > 0 else 0.0
            new_q.append(top)
            new_e.append(ei * ratio)
            d = d * ratio - guess if top > 0 else qi - guess
            if d < 0:
                break
        if d < 0:
            guess = guess / 4 if guess > TINY else 0.0
            continue
        q, e, shifted = [*new_q, d], new_e, shifted + guess
        # The last 2 by 2 corner bounds the smallest value that is left from above.
        a, b, c = q[-2], q[-1], e[-1]
        half = (a + b + c) / 2
        low = a * b / (half + np.sqrt(max(half * half - a * b, 0.0))) if half > 0 else 0.0
        guess = max(low - np.sqrt(max(c * b, 0.0)), 0.0) if c > 0.25 * b else low * (1 - min(2 * c / max(b, TINY), 0.75))
    return np.sort(np.array(found))[::-1]


def twisted(d: np.ndarray, l: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of L D transpose(L) - value from the top, from the bottom, and the pivot where both would meet at each place."""
    n = len(d)
    s, p = np.empty(n), np.empty(n)
    upper, lower = np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, d[-1] - value
    least = -EPSILON ** 2 * value  # stands in for a pivot of zero
    for i in range(n - 1):
        pivot = d[i] + s[i] or least
        lower[i] = d[i] * l[i] / pivot
        s[i + 1] = lower[i] * l[i] * s[i] - value
    for i in reversed(range(n - 1)):
        p[i + 1] = p[i + 1] or least
        pivot = d[i] * l[i] * l[i] + p[i + 1] or least
        upper[i] = d[i] * l[i] / pivot
        p[i] = p[i + 1] * (d[i] / pivot) - value
    return lower, upper, s + p + value


def vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors for ``values`` (squared, falling), as columns.

    Values that lie close together have vectors that are hard to tell apart; those
    are made orthogonal to each other, starting from different places of the matrix.
    """
    least = EPSILON * max(np.abs(diagonal).max(), TINY)
    a = np.where(np.abs(diagonal) < least, least, diagonal)
    d, l, n = a * a, above / a[:-1], len(a)
    out = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        lower, upper, pivots = twisted(d, l, value)
        close = out[:, :k][:, np.abs(values[:k] - value) < 1e-4 * value]
        best = 0.0
        for at in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(n)
            z[at] = 1.0
            for i in reversed(range(at)):
                z[i] = -lower[i] * z[i + 1]
            for i in range(at, n - 1):
                z[i + 1] = -upper[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2 if close.size else 0):
                z -= close @ (close.T @ z)
            size = np.linalg.norm(z)
            if size > best:
                best, out[:, k] = size, z / size
            if best > 0.1:
                break
    return out


def leading(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r`` (the largest ``most``, without zeros) and their right singular vectors as columns."""
    diagonal, above, v = bidiagonal(r)
    values = dqds(diagonal, above)
    values = values[:most][values[:most] > len(r) * EPSILON ** 2 * values[0]]
    return values, v @ vectors(diagonal, above, values)
