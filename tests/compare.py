"""Helpers that compare a Spark result with a DuckDB result as unordered multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int):
        return decimal.Decimal(v).to_eng_string()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, data_dir: str, sql: str, drop: list[str] | None = None):
    drop = drop or []
    cols, rows = duck(data_dir, sql)
    keep = [c for c in df.columns if c not in drop]
    assert [c for c in cols if c not in drop] == keep, (cols, df.columns)
    idx = [cols.index(c) for c in keep]
    expected = canon_rows([[r[i] for i in idx] for r in rows])
    actual = canon_rows(df.select(*keep).collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
