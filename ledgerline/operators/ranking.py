"""Competition ranks ("1 + rows strictly ahead") that stay distributed.

A ``rank()`` window partitioned by a low-cardinality column (a country, or no
column at all) sorts every row of a group in one task.  Here ranks are
computed on the table of distinct ``(group, value)`` pairs with their row
counts, which is bounded by the number of distinct values rather than rows,
and joined back to the rows.  Without a group column the distinct values are
ranked by a distributed prefix sum rather than one global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def competition_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rank",
    ascending: bool = False,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows in the same group with a strictly greater value.

    With ``ascending=True`` the rows with a strictly smaller value count.  Ties share a rank and gaps follow.  NULL group values form one group.
    Rows with a NULL value get a NULL rank.
    """
    groups = list(group_cols)
    if not groups:
        return _global_competition_rank(df, value_col, rank_col, ascending)
    counts = df.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("__n")).filter(
        F.col(value_col).isNotNull()
    )
    order = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    ahead = Window.partitionBy(*groups).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)],
        F.col(value_col).alias("__v"),
        (F.coalesce(F.sum("__n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    cond = F.col(value_col) == F.col("__v")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    joined = df.join(ranks, cond, "left")
    return joined.drop("__v", *[f"__g{i}" for i in range(len(groups))])


def _global_competition_rank(df: DataFrame, value_col: str, rank_col: str, ascending: bool) -> DataFrame:
    """Competition rank over the whole table, without a single-partition window.

    The distinct values are range-partitioned in ranking order and
    checkpointed, so partition ``b`` holds a contiguous run of values.  A
    value's rank is 1 + the rows in earlier partitions (an offset table with
    one row per partition, broadcast) + the rows of values ahead in its own
    partition (a window per partition).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__n")).filter(F.col(value_col).isNotNull())
    ranged = (
        counts.repartitionByRange(parts, order)
        .withColumn("__b", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("__b").agg(F.sum("__n").alias("__t"))
    offsets = totals.select(
        "__b",
        F.coalesce(
            F.sum("__t").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__off"),
    )
    ahead = Window.partitionBy("__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.join(F.broadcast(offsets), "__b").select(
        F.col(value_col).alias("__v"),
        (F.col("__off") + F.coalesce(F.sum("__n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return df.join(ranks, F.col(value_col) == F.col("__v"), "left").drop("__v")
