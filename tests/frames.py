"""Helpers to compare a Spark result with a DuckDB result as unordered multisets of rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("venues", "reviewers", "venue_reviews", "reviewer_vectors", "venue_vectors")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every dump of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else round(float(value), 6)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
    return list(df.columns), rows_of(pdf, list(df.columns))


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-6) -> str | None:
    """None when both sides hold the same rows (floats within ``tol``); else a short description."""
    columns, left = spark_rows(spark_df)
    ref = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in ref.columns]
    if missing:
        return f"reference lacks columns {missing}; has {list(ref.columns)}"
    right = rows_of(ref, columns)
    if len(left) != len(right):
        return f"row count {len(left)} != reference {len(right)}"
    for a, b in zip(left, right):
        if not _same(a, b, tol):
            return f"first differing row:\n  spark {a}\n  sql   {b}"
    return None


def _same(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b
