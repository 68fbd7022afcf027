"""Compare a Spark result with rows from reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

ALL_TABLES = ("spend_archive", "spend_deltas", "contract_inventory", "category_taxonomy")


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("null",)
        return ("num", float(f"{value:.12g}") if abs(value) >= 1e-9 else 0.0)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(canon(v) for v in value))
    if hasattr(value, "asDict"):
        return ("row", tuple(canon(v) for v in value))
    return ("str", str(value))


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] in ("list", "row"):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _shape(row):
    return tuple(("num",) if v[0] == "num" else v for v in row)


def same_rows(got: list[tuple], exp: list[tuple]) -> bool:
    """Equal multisets of canonical rows, numbers compared with a relative tolerance."""
    if got == exp:
        return True
    if len(got) != len(exp):
        return False
    groups: dict = {}
    for row in exp:
        groups.setdefault(_shape(row), []).append(row)
    for row in got:
        bucket = groups.get(_shape(row))
        if not bucket:
            return False
        for i, cand in enumerate(bucket):
            if all(_close(x, y) for x, y in zip(row, cand)):
                bucket.pop(i)
                break
        else:
            return False
    return True


def assert_same(df, tables_dir: str, sql: str, columns_must_match: bool = True) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; return the row count."""
    cols, expected = duck(tables_dir, sql)
    if columns_must_match:
        assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    got = canon_rows(df.collect())
    exp = canon_rows(expected)
    if not same_rows(got, exp):
        got_set, exp_set = set(got), set(exp)
        missing = [r for r in exp if r not in got_set][:3]
        extra = [r for r in got if r not in exp_set][:3]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
    return len(got)
