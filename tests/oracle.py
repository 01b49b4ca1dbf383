"""Row-set comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


def assert_same_rows(spark_df, con, sql, digits=9, columns=None):
    """Same multiset of rows (floats compared after rounding to ``digits``)."""
    cols = columns or spark_df.columns
    duck = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    ours = rows_of(spark_df, cols)
    a = sorted((tuple(_norm(v, digits) for v in r) for r in ours), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"row mismatch\n spark={x}\n duck ={y}"
