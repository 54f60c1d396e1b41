"""Compare a Spark result with rows from DuckDB (or pandas) as multisets.

Used by the test suite to check each job against its reference SQL.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("ride_events", "ride_lines", "ride_messages", "accident_events")


def duckdb_rows(sql: str, folder: str, tables=TABLES) -> pd.DataFrame:
    """Run `sql` in DuckDB with each table of `folder` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    """One comparable Python value; NULL and NaN both become None, as pandas
    cannot tell them apart in numeric columns."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "to_datetime64"):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "item"):
        v = v.item()
    if v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in rec)
            for rec in pdf[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0)
                                            for x in r))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    return df.toPandas()


def _close(a, b, rel=1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def diff_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None,
              limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    columns = columns or list(want.columns)
    missing = [c for c in columns if c not in got.columns]
    if missing:
        return f"missing columns {missing}"
    g, w = normalized_rows(got, columns), normalized_rows(want, columns)
    if len(g) != len(w):
        gs, ws = set(g), set(w)
        return (f"row counts differ: got {len(g)}, want {len(w)}; "
                f"only got: {list(gs - ws)[:limit]}; only want: {list(ws - gs)[:limit]}")
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return ""
