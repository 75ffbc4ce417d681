"""Jobs over landed order CSV files: reading, quarantine and the CSV sales summary job.

Each file starts with the header ``order_id,customer_id,region,amount,product``.
Fields follow standard CSV quoting (double quotes, doubled inside); an empty
field is NULL.  Amounts are text until checked: a number is a signed decimal
with an optional exponent once trimmed; anything else (``abc``, ``NaN``,
``1,234.56``) keeps its row but adds nothing to a total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import transforms as tx
from ledgerline.plans.orders import summarize_regions
from ledgerline.sources import read_csv, read_parquet, write_csv, write_parquet
from ledgerline.sources.files import CSV_ROUND_TRIP_OPTIONS

ORDER_CSV_SCHEMA = "order_id STRING, customer_id STRING, region STRING, amount STRING, product STRING"
SUMMARY_SCHEMA = "region STRING, total_amount DOUBLE, customer_count BIGINT"

# A numeric amount, once trimmed: optional sign, digits with an optional
# point (or a point and digits), optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A double-quoted stretch of a CSV field; a field with doubled quotes inside is several of them.
QUOTED_FIELD = '"[^"]*"'


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order CSV files with their header into five text columns, as declared.

    Files are found in ``path`` and all folders below it.
    """
    return read_csv(spark, path, schema=ORDER_CSV_SCHEMA, recursiveFileLookup="true")


def read_order_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read order CSV files with their header, letting Spark infer the column types."""
    return read_csv(spark, path, recursiveFileLookup="true")


def amount_value(text: Column) -> Column:
    """The amount as a double when the trimmed text is a number, else NULL."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast("double"))


def clean_csv_orders(orders: DataFrame) -> DataFrame:
    """Drop rows lacking order_id, customer_id or amount text, then keep one row per order_id.

    The survivor has the smallest numeric amount (non-numeric amounts last),
    then the smallest customer_id, region and product, NULLs last.
    """
    kept = tx.drop_nulls(orders, "order_id", "customer_id", "amount").withColumn(
        "amount_value", amount_value(F.col("amount"))
    )
    return tx.keep_first(kept, ["order_id"], ["amount_value", "customer_id", "region", "product", "amount"])


def csv_sales_summary(orders: DataFrame) -> DataFrame:
    """``(region, total_amount, customer_count)`` over cleaned CSV orders with a region."""
    clean = clean_csv_orders(orders).filter(F.col("region").isNotNull())
    return summarize_regions(clean.select("region", "customer_id", F.col("amount_value").alias("amount")))


def sales_summary_job(spark: SparkSession, csv_path: str, parquet_out: str, csv_out: str) -> DataFrame:
    """Entry-point job: read order CSV files, clean, summarize per region, write Parquet and CSV.

    The summary is computed once and written as Parquet; the CSV copy is
    written from that Parquet copy, so the input is not read twice.  Both
    folders are replaced, so a rerun after a stop yields the same outputs.
    Returns the Parquet copy read back, largest total first.
    """
    summary = csv_sales_summary(read_order_csv(spark, csv_path))
    write_parquet(summary, parquet_out)
    written = read_parquet(spark, parquet_out)
    write_csv(written, csv_out)
    return written.orderBy(F.col("total_amount").desc_nulls_last(), F.col("region"))


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary CSV copy back with its declared schema."""
    return read_csv(spark, path, schema=SUMMARY_SCHEMA)


def order_csv_rejects(lines: DataFrame) -> DataFrame:
    """CSV order lines that cannot be read as a valid order, with the first reason.

    Reasons: 'blank' (empty or white space only), 'field_count' (not five
    fields under CSV quoting), 'amount' (a non-empty amount that is not a
    number).  Line 1 of each file, the header, is never rejected.
    """
    line = F.col("line")
    fields_outside_quotes = F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, ""), ",", -1))
    parsed = F.from_csv(line, ORDER_CSV_SCHEMA, {**CSV_ROUND_TRIP_OPTIONS, "emptyValue": ""})
    amount = parsed.getField("amount")
    reason = (
        F.when(line.rlike(r"^\s*\z"), F.lit("blank"))
        .when(fields_outside_quotes != 5, F.lit("field_count"))
        .when(amount.isNotNull() & (amount != "") & amount_value(amount).isNull(), F.lit("amount"))
    )
    return (
        lines.filter(F.col("line_no") != 1)
        .select("source_file", "line_no", "line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
