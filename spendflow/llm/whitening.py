"""Whitening of embedding vectors.

Whitened vectors have no mean, and their leading directions all vary alike, so
distances are no longer ruled by a few strong directions.  Values are first
rounded down to multiples of 1/256, which makes every sum exact.  Each task
reduces its centred vectors to a small triangular matrix (QR); these matrices are
stacked and reduced again until one is left.  Its singular values and vectors
(``singular_values``) are those of all vectors together, and no covariance
matrix, which would square the errors, is ever formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.llm.common import saved
from spendflow.llm.singular_values import leading

#: Parts of one that embedding values are rounded to.
STEPS = 256
#: Triangular matrices that one task stacks.
STACKED = 32
#: Rows of vectors that are reduced at once.
BLOCK_ROWS = 4096


def whole(embedding: str) -> Column:
    """The vector in steps, or null where it or one of its values is missing or not finite."""
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(values, lambda c: F.floor(c * STEPS)))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def per_task(df: DataFrame, reduce: Callable[[Iterator[np.ndarray]], dict[str, list]], schema: str) -> DataFrame:
    """One row for every task of ``df`` that holds vectors (its only column), made from its matrices of vectors."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = reduce(matrix(b.column(0).slice(a, BLOCK_ROWS)) for b in batches for a in range(0, b.num_rows, BLOCK_ROWS))
        if row:
            yield pa.RecordBatch.from_pydict(row)

    return df.mapInArrow(mapped, schema)


def added(parts: DataFrame) -> list[int | float]:
    """The sum of the lists (``part``) of all rows, place by place."""
    each = parts.select(F.posexplode("part").alias("i", "value")).groupBy("i").agg(F.sum("value").alias("value"))
    return [r["value"] for r in each.orderBy("i").collect()]


def sums(fit: DataFrame) -> tuple[int, list[int]]:
    """Number and exact sum of the vectors ``x`` of ``fit``."""
    def reduce(blocks: Iterator[np.ndarray]) -> dict[str, list]:
        total = None
        for block in blocks:
            own = np.append(len(block), block.sum(axis=0))
            total = own if total is None else total + own
        return {} if total is None else {"part": [total]}

    n, *total = added(per_task(fit.select("x"), reduce, "part array<long>")) or [0]
    return int(n), [int(t) for t in total]


def triangle(fit: DataFrame, n: int, total: list[int]) -> np.ndarray:
    """The triangular factor of all centred vectors of ``fit``."""
    offset = np.array(total, dtype=float)

    def reduce(blocks: Iterator[np.ndarray]) -> dict[str, list]:
        r = None
        for block in blocks:
            rows = (block * float(n) - offset) / n
            r = np.linalg.qr(rows if r is None else np.vstack([r, rows]), mode="r")
        return {} if r is None else {"r": [r.ravel()]}

    def stack(parts: pd.DataFrame) -> pd.DataFrame:
        rows = np.vstack([np.reshape(r, (-1, len(offset))) for r in parts["r"]])
        return pd.DataFrame({"r": [np.linalg.qr(rows, mode="r").ravel()]})

    parts = saved(per_task(fit.select("x"), reduce, "r array<double>"), "triangles")
    left = parts.count()
    while left > STACKED:
        left = -(-left // STACKED)
        dealt = parts.groupBy(F.pmod(F.xxhash64("r"), F.lit(left)).alias("group"))
        parts = saved(dealt.applyInPandas(stack, "r array<double>"), "triangles")
    rows = np.vstack([np.reshape(r["r"], (-1, len(offset))) for r in parts.collect()])
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((len(offset) - len(r), len(offset)))])


def identity_error(fit: DataFrame, n: int, whitened: Callable[[np.ndarray], np.ndarray]) -> float:
    """The largest entry, in size, of the whitened vectors' covariance minus the identity."""
    def reduce(blocks: Iterator[np.ndarray]) -> dict[str, list]:
        total = 0
        for block in blocks:
            w = np.column_stack([np.ones(len(block)), whitened(block)])
            total = total + w.T @ w
        return {"part": [total.ravel()]} if np.ndim(total) else {}

    products = np.array(added(per_task(fit.select("x"), reduce, "part array<double>"))) / n
    products = products.reshape(int(len(products) ** 0.5), -1)
    mean = products[0, 1:]
    return float(np.abs(products[1:, 1:] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened values of every vector of ``vectors`` (``vec_id``, ``embedding``), one row per vector and component.

    Mean and directions come from the distinct vectors, so copies weigh once.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (the
    distinct vectors), ``deviation`` (n times the distance to the mean, squared, in
    steps; null beyond 64 bits), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity).  Vectors that are null, empty, or hold
    null or infinite values are left out, as are those shorter than the longest.
    Directions in which nothing varies are no components, so a table whose vectors
    are all equal gives no rows.  Repeated rows and null ids are returned as they
    come; other columns are ignored.
    """
    usable = vectors.select("vec_id", whole("embedding").alias("x")).where(F.size("x") > 0)
    fit = saved(usable.select("x").distinct(), "distinct-vectors")
    shortest, longest = fit.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        usable, fit = (t.where(F.size("x") == longest) for t in (usable, fit))
    n, total = sums(fit)
    r = triangle(fit, n, total) if n else np.zeros((1, 1))
    squares, directions = leading(r, components)
    if not len(squares):
        nothing = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
        return usable.where(F.lit(False)).select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in nothing.items()])

    sizes = directions / np.sqrt(squares / n)

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x * float(n) - np.array(total, dtype=float)) / n @ sizes

    def deviation(x: np.ndarray) -> list[int | None]:
        about = ((x * float(n) - np.array(total, dtype=float)) ** 2).sum(axis=1)
        exact = ((x * n - np.array(total)) ** 2).sum(axis=1)
        return [int(d) if a < 2.0 ** 63 else None for a, d in zip(about, exact, strict=True)]

    @F.pandas_udf("deviation long, whitened array<double>")
    def placed(x: pd.Series) -> pd.DataFrame:
        rows = np.stack(x.tolist()) if len(x) else np.zeros((0, len(total)), dtype=np.int64)
        return pd.DataFrame({"deviation": pd.array(deviation(rows), dtype="Int64"), "whitened": list(whitened(rows))})

    explained = F.array(*[F.lit(float(s)) for s in squares / (r ** 2).sum()])
    error = identity_error(fit, n, whitened)
    each = usable.select("vec_id", placed("x").alias("p")).select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("i", "whitened"))
    return each.select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))
