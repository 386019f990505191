"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["file_lines", "text_files", "file_changes", "doc_labels", "line_feed",
          "lookups", "stop_lists", "documents"]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(df, sql: str, data_dir: str, digits: int = 9):
    """The Spark frame and the SQL give the same multiset of rows (same column order)."""
    cols, expected = run_sql(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalized(actual, digits), normalized(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
