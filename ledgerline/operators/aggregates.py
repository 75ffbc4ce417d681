"""Grouped aggregates and table profiles.

Every aggregate here is a plain ``groupBy().agg()`` of built-in functions, so
Spark pre-aggregates each partition before the shuffle (partial/final
aggregation); a hot key costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, key: str, column: str, name: str | None = None) -> DataFrame:
    """Sum of ``column`` per ``key`` as ``total_<column>``.

    NULL keys form a group; NULL values are skipped; a group with no non-NULL
    value sums to NULL.  Unsorted.
    """
    return df.groupBy(key).agg(F.sum(column).alias(name or f"total_{column}"))


def group_count(df: DataFrame, key: str) -> DataFrame:
    """Rows per key in a BIGINT column ``count``, largest first, ties by key ascending."""
    if key == "count":
        raise ValueError("a key named 'count' would clash with the count column")
    return df.groupBy(key).count().orderBy(F.desc("count"), F.col(key).asc_nulls_last())


def group_count_distinct(df: DataFrame, key: str, column: str, name: str = "distinct_count") -> DataFrame:
    """Distinct values of ``column`` per ``key``; a NULL value counts as one value."""
    return df.groupBy(key).agg(F.count_distinct(F.struct(F.col(column))).alias(name))


def table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row ``(table_name, row_count, column_count)`` per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row ``(table_name, column_name, row_count, null_count)`` per top-level column.

    Each table is scanned once: a single global aggregate counts rows and the
    NULLs of every column, then the one-row result is unpivoted.  NaN and
    empty strings are not NULL.
    """
    parts = []
    for name, df in tables.items():
        counts = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
        ]
        wide = df.agg(*counts)
        pairs = ", ".join(f"'{_sql_quote(c)}', __n{i}" for i, c in enumerate(df.columns))
        parts.append(
            wide.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)", "__rows").select(
                F.lit(name).alias("table_name"),
                F.col("column_name"),
                F.col("__rows").alias("row_count"),
                F.col("null_count"),
            )
        )
    return _union_all(parts)


def stage_audit(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column counts of named pipeline stages: ``(step, stage, row_count, column_count)``.

    Real aggregates are used rather than observed metrics, which can count a
    row twice when a stage is recomputed.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(step).cast("int").alias("step"),
            F.lit(stage).alias("stage"),
            F.col("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for step, (stage, df) in enumerate(stages)
    ]
    return _union_all(parts)


def _sql_quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
