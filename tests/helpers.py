"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(df, cols=None, places: int = 6):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c], places) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql: str, places: int = 6):
    return sorted((tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=repr)
