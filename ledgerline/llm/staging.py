"""Intermediate tables on the cluster's shared storage, and stable row keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not
    the work before it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a unique number per row, fixed by writing the table.

    Document ids may be NULL or repeated; this key tells such rows apart.
    """
    return stage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")


def with_file_row(docs: DataFrame, key: str) -> DataFrame:
    """Like :func:`with_row_key` for rows read from Parquet and at most filtered since, without writing them again.

    A row's number comes from its file and its place there.  The files are
    numbered on Spark's driver, which lists them in any case.  Other tables
    are written.
    """
    path = F.xxhash64("_metadata.file_path")
    try:
        paths = docs.select(path.alias("path"), "_metadata.row_index").select("path").distinct()
    except AnalysisException:
        return with_row_key(docs, key)
    files = [(row[0], n << 40) for n, row in enumerate(paths.collect())]
    numbers = docs.sparkSession.createDataFrame(files, "file_key long, first_row long")
    placed = docs.select("*", path.alias(f"{key}_file"), F.col("_metadata.row_index").alias(key))
    numbered = placed.join(F.broadcast(numbers), F.col(f"{key}_file") == F.col("file_key"))
    return numbered.withColumn(key, F.col(key) + F.col("first_row")).select(*docs.columns, key)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
