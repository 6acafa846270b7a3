"""Comparison helpers for tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = (
    "traversal_records",
    "detector_records",
    "movement_results",
    "link_segment_results",
    "network_results",
    "export_lines",
    "direction_lookup",
    "movement_override_lookup",
    "segment_lookup",
    "link_lookup",
    "vehicle_class_lookup",
    "interval_lookup",
)
SQL_DIR = Path(__file__).resolve().parent.parent / "corridorlab" / "plans"


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def result_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    key = []
    for v in row:
        v = _plain(v)
        if v is None:
            key.append((1, "", 0))
        elif isinstance(v, float):
            key.append((0, "float", "nan" if math.isnan(v) else round(v, 3)))
        else:
            key.append((0, type(v).__name__, v))
    return tuple(key)


def _same(x, y, abs_tol: float) -> bool:
    x, y = _plain(x), _plain(y)
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        if math.isnan(x) or math.isnan(float(y)):
            return math.isnan(x) and math.isnan(float(y))
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=abs_tol)
    return x == y


def assert_same_rows(spark_rows, sql_rows, abs_tol: float = 1e-9):
    """Same multiset of rows; floats equal to a relative 1e-9 (or within
    ``abs_tol``, e.g. one step of a rounded report value)."""
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(u, v, abs_tol) for u, v in zip(x, y)), f"{x} != {y}"
