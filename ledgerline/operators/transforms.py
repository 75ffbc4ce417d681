"""Row-level table operators: projection, renaming, filters, deduplication, joins, sorts.

All are thin, lazy DataFrame transformations taking the DataFrame first, so
they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the named columns in the given order (``a.b`` reaches into a struct)."""
    return df.select(*columns)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column in place; every other column keeps its name and position."""
    return df.withColumnRenamed(old, new)


def add_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a computed column, or replace the column of that name."""
    return df.withColumn(name, expr)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` is TRUE; FALSE and NULL rows are dropped."""
    return df.filter(condition)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any listed column is NULL.

    Unlike ``DataFrame.na.drop`` this tests only for NULL: NaN and empty
    strings stay.  An empty column list changes nothing.
    """
    if not columns:
        return df
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row DISTINCT; NULLs compare equal."""
    return df.dropDuplicates()


OrderSpec = str | tuple[str, str]


def _sort_columns(order_by: Sequence[OrderSpec]) -> list[Column]:
    cols = []
    for spec in order_by:
        name, direction = (spec, "asc") if isinstance(spec, str) else spec
        c = F.col(name)
        cols.append(c.asc_nulls_last() if direction == "asc" else c.desc_nulls_last())
    return cols


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderSpec]) -> DataFrame:
    """One row per key: the first in ``order_by`` order, NULLs last; NULL keys form one group.

    Each spec is a column name (ascending) or ``(name, "asc" | "desc")``.
    Written as ``row_number() = 1`` over a window per key, which Spark plans
    with a partial group limit before the shuffle: every map task keeps only
    its best row per key, so a key holding a third of all rows sends one row
    per task across the network, not a third of the data to one task.
    """
    if not keys:
        raise ValueError("keep_first needs at least one key column")
    w = Window.partitionBy(*keys).orderBy(*_sort_columns(order_by))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def dedup_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[OrderSpec] | None = None) -> DataFrame:
    """One whole row per key; NULL keys form one group.

    Without ``order_by`` the survivor is arbitrary.  With it, the survivor is
    the first row in that order and the remaining columns, ascending, break
    ties so the result is repeatable.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("dedup_by needs at least one key column")
    if order_by is None:
        return df.dropDuplicates(keys)
    named = {s if isinstance(s, str) else s[0] for s in order_by}
    rest = [c for c in df.columns if c not in named and c not in keys]
    return keep_first(df, keys, list(order_by) + rest)


def join_using(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared column names; each key appears once, first.  NULL keys never match."""
    return left.join(right, key if isinstance(key, str) else list(key), how)


def sort_desc(df: DataFrame, column: str, *tie_breakers: str) -> DataFrame:
    """Global descending sort, NULLs last; optional ascending tie-breakers."""
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers])


def with_position(df: DataFrame, sort_cols: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, 3 ... in a global sort order, without a one-task window.

    The table is range-partitioned and sorted by Spark, then checkpointed to
    the session's checkpoint folder so row placement is fixed.  Each row's
    position is its index inside its partition plus the row count of all
    earlier partitions; those per-partition counts form a table with one row
    per partition, small enough to broadcast whatever the data size.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*sort_cols).checkpoint(eager=True)
    tagged = ordered.withColumn("__part", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row index within the partition in the lower 33.
    tagged = tagged.withColumn("__local", F.col("__idx").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, F.col("__off") + F.col("__local") + 1)
        .drop("__part", "__idx", "__local", "__off")
    )
