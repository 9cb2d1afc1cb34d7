"""Helpers to compare a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("kline_records", "candle_files", "object_events", "candle_requests", "forecast_jobs",
          "forecast_draws", "signal_scores", "training_metrics", "token_logits", "embeddings")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def spark_rows(df) -> list[dict]:
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append({k: (pd.Timestamp(v) if hasattr(v, "tzinfo") and hasattr(v, "year") and not isinstance(v, str)
                        else v) for k, v in d.items()})
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-9,
            columns: list[str] | None = None) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_rows(spark_df)
    cols = columns or list(expected.columns)
    problems = []
    exp_rows = [{c: _norm(v) for c, v in zip(expected.columns, row)} for row in expected.itertuples(index=False)]
    got_rows = [{c: _norm(r.get(c)) for c in cols} for r in got]
    if len(exp_rows) != len(got_rows):
        problems.append(f"row count {len(got_rows)} != expected {len(exp_rows)}")

    def key(r):
        return tuple((r[k] is None, str(r[k])) for k in keys)

    exp_map = {}
    for r in exp_rows:
        exp_map.setdefault(key(r), []).append(r)
    for r in got_rows:
        k = key(r)
        cands = exp_map.get(k)
        if not cands:
            problems.append(f"unexpected row {k}")
            continue
        e = cands.pop(0)
        for c in cols:
            if c not in e:
                continue
            if not _close(r[c], e[c], rel, abs_tol):
                problems.append(f"{k} {c}: got {r[c]!r} expected {e[c]!r}")
    for k, rest in exp_map.items():
        for _ in rest:
            problems.append(f"missing row {k}")
    return problems
