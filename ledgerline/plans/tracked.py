"""Jobs over generic tracked records: ``id, name, category, status, value``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as agg
from ledgerline.operators import transforms as tx


def active_records(records: DataFrame) -> DataFrame:
    """id, name and value of records whose status is exactly 'active' (case and spaces matter)."""
    return tx.filter_rows(records, F.col("status") == F.lit("active")).select("id", "name", "value")


ACTIVE_RECORDS_SQL = "SELECT id, name, value FROM tracked_records WHERE status = 'active'"


def category_totals(records: DataFrame) -> DataFrame:
    """Sum of value per exact category text; NULL category is a group; NULL when no value."""
    return agg.group_sum(records, "category", "value", "total")


CATEGORY_TOTALS_SQL = "SELECT category, sum(value) AS total FROM tracked_records GROUP BY category"


def status_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct ids per exact status text; NULL status is a group."""
    return records.groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("distinct_ids")
    )


STATUS_COUNTS_SQL = """
SELECT status, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM tracked_records GROUP BY status
"""
