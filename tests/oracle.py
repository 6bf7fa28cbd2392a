"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    # A Spark Row is a tuple too; compare it by field name, like a struct.
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _exact_part(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def _groups(rows) -> dict:
    out: dict = {}
    for row in rows:
        norm = tuple(_norm(v) for v in row)
        out.setdefault(repr(_exact_part(norm)), []).append(norm)
    return out


def assert_matches_sql(df, tables_dir: str, sql: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; return row count.

    Floating-point values may differ in summation order, so they are compared
    with a relative tolerance of 1e-9 among rows that agree on all other columns.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got_rows = df.collect()
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    got, want = _groups(got_rows), _groups(expected)
    assert set(got) == set(want), sorted(set(got) ^ set(want))[:3]
    for key, rows in got.items():
        pending = list(want[key])
        assert len(rows) == len(pending), key
        for row in rows:
            match = next((i for i, w in enumerate(pending) if _close(row, w)), None)
            assert match is not None, (row, pending[:3])
            pending.pop(match)
    return len(got_rows)
