"""How many tasks a large shuffle gets.

Spark shuffles into a fixed number of partitions and merges small ones by their
compressed size.  Ledger rows compress well, so in a large ledger a task can get
millions of them, which it then sorts on disk.  Here the number of tasks follows the
number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a task sorts or groups in memory; a few hundred bytes each.
ROWS_PER_TASK = 250_000

#: Keys of a few dozen bytes that every task can hold.
BROADCAST_KEYS = 2_000_000


def spread(rows: DataFrame, size: int, *keys: str | Column) -> DataFrame:
    """Deal ``rows`` out by ``keys`` for a step that needs each key in one task.

    ``size`` is about how many rows there are.  When one task can take them all, the
    step's own shuffle does.
    """
    tasks = math.ceil(size / ROWS_PER_TASK)
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def few(keys: DataFrame) -> DataFrame:
    """``keys`` for a join with many rows: sent to every task unless there are too many, so the rows stay in place."""
    keys = keys.checkpoint(eager=True)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
