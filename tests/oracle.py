"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["claims", "claim_lines", "claim_events", "failed_claims", "batches", "performance_metrics",
          "audit_logs", "facilities", "payer_classes", "physicians", "rvu_data", "validation_rules"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    sub = df[cols].astype(object)
    return [tuple(_norm(v) for v in r) for r in sub.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x) if not isinstance(x, float)
                  else f"{x:.6g}") for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, base: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (multiset
    comparison on the Spark result's column names)."""
    got = spark_df.toPandas()
    want = duck(base).execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    errs = []
    if len(g) != len(w):
        errs.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            errs.append(f"spark {a}\n   sql {b}")
            if len(errs) >= max_report:
                break
    return errs
