"""Comparison helpers: run reference SQL in DuckDB over a folder of Parquet
tables and compare bags of rows with normalised values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(v))
    if hasattr(v, "asDict"):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("str", str(v))


def duck_rows(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{view}\" AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, root: str, sql: str):
    """The DataFrame holds the same columns and the same bag of rows as ``sql``."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = as_bag(df.collect())
    want = as_bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
