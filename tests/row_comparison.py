"""Row comparison against reference SQL in DuckDB."""

import math
import os
from datetime import date, datetime
from decimal import Decimal

TABLES = [
    "counts_wide",
    "geocode_responses",
    "route_requests",
    "pings",
    "zones",
    "houses",
    "students_raw",
    "teachers",
    "catalog_flat",
    "album_changes",
]


def duck_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, sql_or_rows, folder=None, ordered=False):
    """Compare a Spark result with reference rows as a multiset (or in order)."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    if isinstance(sql_or_rows, str):
        cols, want_raw = duck_rows(folder, sql_or_rows)
        assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    else:
        want_raw = sql_or_rows
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
