"""Keyed tables maintained run by run.

A kept table holds one row per key: the first under a total order (for orders
the latest arrival, for accounts the latest version).  Such a rule is a
minimum, so it gives the same rows whatever the split into runs, and applying
a run twice changes nothing.

Layout under the table's folder:

* ``parts/`` -- one new Parquet folder per run with that run's own survivors,
  so a run writes as much as it brings.  No folder is ever changed.
* ``log/`` -- one small row per run: how far the source has been processed and
  which parts make up the table.  Readers take the newest row, then the best
  row per key over its parts.

A run takes effect when its log row appears, as a single new file.  A run that
stopped before that left at most an unlisted part, and is done again.

Every :data:`MERGE_PARTS` neighbouring parts of one size class are merged into
one of the next class, in the same step as the run.  A row is thus rewritten
about once per tenfold growth of the history, and few parts are read.  Parts
that are no longer listed stay for readers that began earlier; a retention job
may delete them.  A table takes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.transforms import OrderSpec, dedup_by

MERGE_PARTS = 10
LOG_SCHEMA = "version long, position string, parts array<struct<size_class int, path string>>"


def latest_version(spark: SparkSession, table_path: str) -> Row | None:
    """The newest log row of a kept table, or None before its first run."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{table_path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.col("version").desc()).first()


def publish(spark: SparkSession, table_path: str, position: str, parts: Sequence[tuple[int, str]]) -> None:
    """Make ``parts`` the table's content, in one step."""
    last = latest_version(spark, table_path)
    row = (last.version + 1 if last else 0, position, list(parts))
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_path}/log")


def write_part(rows: DataFrame, table_path: str) -> str:
    """Write ``rows`` to a new folder of the table; readers see it once it is published."""
    path = f"{table_path}/parts/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return path


def read_parts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """All rows of the table's parts, older rows of a key included; None before the first run."""
    last = latest_version(spark, table_path)
    return spark.read.parquet(*[p.path for p in last.parts]) if last else None


def merge_run(updates: DataFrame, table_path: str, key: str, order_by: Sequence[OrderSpec], position: str) -> None:
    """Add one run's rows to the kept table.

    ``position`` says how far the source has been processed; positions are
    compared as text and grow from run to run.  A run whose position has been
    reached before changes nothing.
    """
    spark = updates.sparkSession
    last = latest_version(spark, table_path)
    if last and position <= last.position:
        return
    parts = [(p.size_class, p.path) for p in last.parts] if last else []
    parts.append((0, write_part(dedup_by(updates, [key], order_by), table_path)))
    while len(parts) >= MERGE_PARTS and parts[-MERGE_PARTS][0] == parts[-1][0]:
        rows = spark.read.parquet(*[path for _, path in parts[-MERGE_PARTS:]])
        merged = write_part(dedup_by(rows, [key], order_by), table_path)
        parts[-MERGE_PARTS:] = [(parts[-1][0] + 1, merged)]
    publish(spark, table_path, position, parts)


def run_boundaries(df: DataFrame, column: str, runs: int) -> list[dt.datetime]:
    """Cut points that split ``column`` into about ``runs`` runs, the last one its maximum.

    Every cut point is a value of the column, so all rows sharing one value
    fall in the same run.  Computed with an approximate percentile: a few
    values travel to the driver, never the rows.
    """
    qs = [i / runs for i in range(1, runs)] + [1.0]
    row = df.agg(F.percentile_approx(column, qs, 1000).alias("cuts")).first()
    cuts = sorted({c for c in (row["cuts"] or []) if c is not None})
    return cuts


def incremental_merge(
    source: DataFrame,
    watermark_col: str,
    table_path: str,
    key: str,
    order_by: Sequence[OrderSpec],
    boundaries: Sequence[dt.datetime],
) -> DataFrame:
    """Process ``source`` in runs cut at ``boundaries`` of ``watermark_col``; return the table.

    Each run takes the rows after the last processed value up to its boundary.
    Rows without a ``watermark_col`` belong to no run.
    """
    spark = source.sparkSession
    for cut in boundaries:
        position = cut.isoformat(sep=" ", timespec="microseconds")
        last = latest_version(spark, table_path)
        run = source.filter(F.col(watermark_col) <= F.lit(position).cast("timestamp_ntz"))
        if last:
            run = run.filter(F.col(watermark_col) > F.lit(last.position).cast("timestamp_ntz"))
        merge_run(run, table_path, key, order_by, position)
    rows = read_parts(spark, table_path)
    return source.limit(0) if rows is None else dedup_by(rows, [key], order_by)
