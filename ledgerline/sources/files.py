"""Readers for Parquet, CSV and JDBC tables.

Readers stay lazy: nothing is counted or scanned until an action runs, so
filters and projections added later still reach the scan (Parquet pushdown,
column pruning, partition pruning).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

# CSV options that make a write followed by a read return the same values:
# spaces are kept, quotes are doubled (RFC 4180) rather than backslash-escaped,
# an unquoted empty field is NULL while a quoted one is the empty string, and
# timestamps carry all six fraction digits.
CSV_ROUND_TRIP_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# Spark reads a quoted empty field ("") as emptyValue and then treats any
# value equal to nullValue as NULL, so with both empty an empty string would
# read back as NULL.  Quoted empties are read as a random marker instead, new
# for each read, and turned back into empty strings.


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet file or folder (partition folders are discovered)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Scan CSV files with a header.

    With ``schema`` the columns are typed as declared and no inference pass
    over the data is made; without it Spark infers the types, which costs one
    extra pass over the input.  Field text is kept exactly (no trimming); an
    empty unquoted field reads as NULL and a quoted empty field as the empty
    string.
    """
    marker = f"empty-{uuid.uuid4().hex}"
    reader = spark.read.options(**CSV_ROUND_TRIP_OPTIONS | {"emptyValue": marker}).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.options(**options).csv(path)
    def restore_empty(name: str):
        c = F.col(f"`{name}`")
        return F.when(c == F.lit(marker), F.lit("")).otherwise(c).alias(name)

    return df.select(
        *[restore_empty(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
          for f in df.schema.fields]
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    **options: str,
) -> DataFrame:
    """Scan one database table.

    Pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` to read it in parallel ranges; Spark's ranges cover the
    whole table (rows outside the bounds fall into the first or last range),
    so every row is read exactly once.  ``fetchsize`` sets rows per round trip.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    return reader.options(**options).load()
