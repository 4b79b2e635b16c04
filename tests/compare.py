"""Run a DuckDB statement over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from shopfloor.schemas import ALL_TABLES


def duckdb_rows(root: str, sql: str, tables=tuple(ALL_TABLES)) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return columns, rows


def _norm(value):
    if isinstance(value, Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        return ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value)
    return ("v", value)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple((v is None, str(type(v[1]).__name__) if v else "", v[1] if v else 0) for v in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    """Compare two row lists as multisets (or in order), numbers with a relative tolerance."""
    left = [tuple(None if v is None else _norm(v) for v in r) for r in spark_rows]
    right = [tuple(None if v is None else _norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b):
            return False, f"row {i}: width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if x is None or y is None:
                if x is not y:
                    return False, f"row {i}: {a} != {b}"
            elif not _close(x, y):
                return False, f"row {i}: {a} != {b}"
    return True, ""
