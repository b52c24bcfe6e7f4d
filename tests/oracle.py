"""Comparing a DataFrame with the result of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("marketinfo", "bar_history", "stock_pool", "trade_calendar", "bar_feed")


def duck(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_df, folder: str, query: str, digits: int = 7, rel: float = 1e-7):
    """Assert the DataFrame and the SQL return the same columns and the same multiset of rows."""
    cols, rows = duck(folder, query)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(rows), f"{len(got)} rows from Spark, {len(rows)} from SQL"
    a = sorted(([_norm(v, 4) for v in r] for r in got), key=_key)
    b = sorted(([_norm(v, 4) for v in r] for r in rows), key=_key)
    full_a = sorted(got, key=lambda r: _key([_norm(v, 4) for v in r]))
    full_b = sorted(rows, key=lambda r: _key([_norm(v, 4) for v in r]))
    for ra, rb, ka, kb in zip(full_a, full_b, a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                xa = float(x) if isinstance(x, Decimal) else x
                ya = float(y) if isinstance(y, Decimal) else y
                assert xa == ya, (ra, rb)
    return len(got)
