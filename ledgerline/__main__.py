"""Command line for the batch jobs, for use with ``spark-submit``.

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py \
        sales-summary-job CSV_DIR SUMMARY_PARQUET SUMMARY_CSV
    spark-submit --py-files ledgerline.zip ledgerline/__main__.py \
        load-sales-records LINES_PARQUET RECORDS_OUT QUARANTINE_OUT

(or ``python -m ledgerline ...`` on a machine with PySpark installed).  The session comes
from ``SparkSession.builder.getOrCreate()``, so master, memory and
``spark.checkpoint.dir`` are set the usual way.  Each job replaces its outputs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline batch job.")
    jobs = parser.add_subparsers(dest="job", required=True)
    summary = jobs.add_parser("sales-summary-job", help="Regional sales summary from landed order CSV files.")
    summary.add_argument("csv_dir", help="folder of order CSV files with a header line")
    summary.add_argument("parquet_out", help="folder to replace with the summary as Parquet")
    summary.add_argument("csv_out", help="folder to replace with the summary as CSV")
    load = jobs.add_parser("load-sales-records", help="Parse, load and quarantine raw sales record lines.")
    load.add_argument("lines", help="Parquet table of (source_file, line_no, value)")
    load.add_argument("records_out", help="folder to replace with valid records, partitioned by sale date")
    load.add_argument("quarantine_out", help="folder to replace with rejected lines and their error")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job; returns the number of rows it wrote (records, or summary rows)."""
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    if args.job == "sales-summary-job":
        from ledgerline.plans.csv_orders import sales_summary_job

        written = sales_summary_job(spark, args.csv_dir, args.parquet_out, args.csv_out)
    else:
        from ledgerline.plans.records import load_sales_records
        from ledgerline.sources import read_parquet

        written = load_sales_records(read_parquet(spark, args.lines), args.records_out, args.quarantine_out)
    return written.count()


if __name__ == "__main__":
    print(f"wrote {main(sys.argv[1:])} rows")
