"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm_value(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                              and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same_rows(sdf, duck_con, sql: str, columns: list[str] | None = None):
    """Spark's rows equal DuckDB's rows, order ignored, doubles to 6 places."""
    got = spark_rows(sdf)
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    want = pd.DataFrame(cur.fetchall(), columns=names)
    columns = columns or list(got.columns)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    g, w = _rows(got, columns), _rows(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} duckdb {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"first differing row:\nspark  {a}\nduckdb {b}"
