"""Compare a Spark DataFrame with a DuckDB query over the same landed tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "statement_lines", "alert_messages", "anomaly_reviews", "summary_replies",
    "category_rules", "category_budgets", "spend_events", "embeddings",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp) or (hasattr(v, "isoformat") and not isinstance(v, str)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        text = ts.isoformat(sep=" ")
        return text[:10] if text[10:].strip(" 0:") == "" else text
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def rows_equal(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(rows_equal(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, key: list[str], columns: list[str] | None = None, max_report: int = 5):
    """Return a list of mismatch descriptions (empty when equal)."""
    columns = columns or spark_df.columns
    left = spark_df.select(*columns).toPandas()
    right = con.sql(sql).df()[columns]
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    lk = {tuple(_norm(r[k]) for k in key): r for r in left.to_dict("records")}
    rk = {tuple(_norm(r[k]) for k in key): r for r in right.to_dict("records")}
    if len(lk) != len(left):
        problems.append("spark keys not unique")
    missing = set(rk) - set(lk)
    extra = set(lk) - set(rk)
    if missing:
        problems.append(f"{len(missing)} keys missing in spark, e.g. {list(missing)[:3]}")
    if extra:
        problems.append(f"{len(extra)} extra keys in spark, e.g. {list(extra)[:3]}")
    bad = 0
    for k in set(lk) & set(rk):
        for c in columns:
            a, b = _norm(lk[k][c]), _norm(rk[k][c])
            if not rows_equal(a, b):
                bad += 1
                if bad <= max_report:
                    problems.append(f"key {k} column {c}: spark {a!r} vs sql {b!r}")
    if bad > max_report:
        problems.append(f"... {bad} cell mismatches in all")
    return problems


def frame(df) -> pd.DataFrame:
    return df.toPandas()
