"""Data-quality reports over landed orders.

* :func:`region_label_variants` shows how raw region texts spread over one
  intended region (same text once trimmed and lower-cased), so a team can see
  how much the exact-text reports split a region.
* :func:`arrival_delay_profile` counts rows per region by how long after the
  order they arrived, which is what the lateness allowance of the hourly
  streaming job should be chosen from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.validation import trim_space


def region_label_variants(orders: DataFrame) -> DataFrame:
    """``(canonical_region, region, row_count, variant_count)`` per raw region text.

    canonical_region is the text trimmed of white space and lower-cased (NULL
    for NULL); variant_count is how many raw texts share that canonical form.
    """
    per_text = orders.groupBy("region").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "canonical_region", F.lower(trim_space(F.col("region")))
    )
    # One row per raw region text: a small table, so the window per canonical form is cheap.
    w = Window.partitionBy("canonical_region")
    return per_text.select(
        "canonical_region", "region", "row_count", F.count(F.lit(1)).over(w).alias("variant_count")
    )


REGION_LABEL_VARIANTS_SQL = r"""
SELECT canonical_region, region, row_count, count(*) OVER (PARTITION BY canonical_region) AS variant_count
FROM (SELECT region, count(*) AS row_count, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS canonical_region
      FROM sales_orders GROUP BY region) t
"""

# Arrival delay classes, from loaded_at minus order_ts.
DELAY_CLASSES = ["before_order", "under_1h", "1h_to_24h", "1d_to_7d", "over_7d", "no_order_time"]


def arrival_delay_profile(orders: DataFrame) -> DataFrame:
    """``(region, delay_class, row_count)``: rows per region and arrival delay class."""
    loaded, ordered = F.col("loaded_at"), F.col("order_ts")

    def after(interval: str):
        return ordered + F.expr(f"INTERVAL {interval}")

    cls = (
        F.when(ordered.isNull(), F.lit("no_order_time"))
        .when(loaded < ordered, F.lit("before_order"))
        .when(loaded < after("1 HOUR"), F.lit("under_1h"))
        .when(loaded <= after("24 HOURS"), F.lit("1h_to_24h"))
        .when(loaded <= after("7 DAYS"), F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )
    return orders.groupBy("region", cls.alias("delay_class")).agg(F.count(F.lit(1)).alias("row_count"))


ARRIVAL_DELAY_PROFILE_SQL = """
SELECT region, CASE WHEN order_ts IS NULL THEN 'no_order_time'
                    WHEN loaded_at < order_ts THEN 'before_order'
                    WHEN loaded_at < order_ts + INTERVAL 1 HOUR THEN 'under_1h'
                    WHEN loaded_at <= order_ts + INTERVAL 24 HOUR THEN '1h_to_24h'
                    WHEN loaded_at <= order_ts + INTERVAL 7 DAY THEN '1d_to_7d'
                    ELSE 'over_7d' END AS delay_class, count(*) AS row_count
FROM sales_orders GROUP BY 1, 2
"""
