"""Compare a Spark DataFrame with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark_df, con, sql: str, rel_tol: float = 1e-9):
    """Return a list of differences (empty when equal as multisets)."""
    columns = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, row)) for row in cur.fetchall()]
    missing_cols = [c for c in columns if c not in names]
    if missing_cols:
        return [f"reference lacks columns {missing_cols}"]
    g, w = rows_of(got, columns), rows_of(want, columns)
    if len(g) != len(w):
        diffs = [f"row count {len(g)} != {len(w)}"]
    else:
        diffs = []
    from collections import Counter
    cg, cw = Counter(g), Counter(w)
    only_g, only_w = list((cg - cw).elements()), list((cw - cg).elements())
    if only_g or only_w:
        # tolerate float noise: match remaining rows approximately
        def close(a, b):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, (float, int)):
                    if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                        return False
                elif x != y:
                    return False
            return True
        rest_w = list(only_w)
        unmatched = [] if len(only_g) < 2000 else list(only_g)
        for a in (only_g if len(only_g) < 2000 else []):
            for i, b in enumerate(rest_w):
                if close(a, b):
                    rest_w.pop(i)
                    break
            else:
                unmatched.append(a)
        if unmatched or rest_w:
            diffs.append(f"only in spark ({len(unmatched)}): {unmatched[:5]}")
            diffs.append(f"only in reference ({len(rest_w)}): {rest_w[:5]}")
    return diffs
