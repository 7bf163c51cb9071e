"""Helpers that compare a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ("posted_events", "lexicon", "token_taps", "selections", "result_arrivals", "rec_history")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 4) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    cur = con.execute(sql)
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_same(df, con, sql, columns=None):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert df.columns == list(columns), df.columns
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
