"""Helpers to compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from collections import defaultdict
from pathlib import Path

import duckdb

TABLES = ["sales_orders", "record_lines", "order_csv_lines", "customer_accounts", "tracked_records",
          "product_catalog"]


def duck_rows(sql: str, tables_dir: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """Make a value comparable across engines: nested values to tuples, NaN to a marker."""
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        return "NaN" if math.isnan(f) else f
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    return v


def _exact_part(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_multiset(left: list[tuple], right: list[tuple]) -> tuple[bool, list, list]:
    """Multiset equality where floats match within a relative 1e-9."""
    groups: dict[tuple, list[tuple]] = defaultdict(list)
    for r in right:
        groups[_exact_part(r)].append(r)
    unmatched_left = []
    for r in left:
        bucket = groups.get(_exact_part(r), [])
        for i, cand in enumerate(bucket):
            if _close(r, cand):
                bucket.pop(i)
                break
        else:
            unmatched_left.append(r)
    unmatched_right = [r for b in groups.values() for r in b]
    return not unmatched_left and not unmatched_right, unmatched_left, unmatched_right


def assert_same_rows(df, sql: str, tables_dir: Path) -> None:
    """Equal column names and equal multisets of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    ok, only_s, only_d = same_multiset(
        [tuple(norm(v) for v in r) for r in s_rows], [tuple(norm(v) for v in r) for r in d_rows]
    )
    assert ok, f"spark-only {only_s[:5]} duckdb-only {only_d[:5]} (spark {len(s_rows)} rows, duckdb {len(d_rows)})"
