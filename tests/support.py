"""Result comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", round(v, 4) if isinstance(v, float) else v)
                 for v in row)


def assert_same_rows(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]], ignore=()):
    lcols, lrows = left
    rcols, rrows = right
    assert lcols == rcols, f"columns differ: {lcols} vs {rcols}"
    keep = [i for i, c in enumerate(lcols) if c not in ignore]
    lrows = sorted((tuple(r[i] for i in keep) for r in lrows), key=_key)
    rrows = sorted((tuple(r[i] for i in keep) for r in rrows), key=_key)
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} vs {len(rrows)}"
    for a, b in zip(lrows, rrows):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark {a}\n duckdb {b}"
