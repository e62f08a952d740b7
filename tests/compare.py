"""Order-insensitive comparison of result tables (Spark vs. DuckDB or a
brute-force Python version)."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

TABLES = ["match_files", "ingest_ledger", "delivery_rows", "csv_lines", "season_report"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df: pd.DataFrame, ref_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results as a list of messages (empty: equal)."""
    problems = []
    if list(spark_df.columns) != list(ref_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(ref_df.columns)}")
        return problems
    a, b = rows_of(spark_df, list(spark_df.columns)), rows_of(ref_df, list(ref_df.columns))
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if only_a or only_b:
        problems.append(f"only in result: {only_a}")
        problems.append(f"only in reference: {only_b}")
    return problems
