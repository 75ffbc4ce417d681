"""Order activity over time: subtotals for pivot tables, trailing days per region, bursts per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans import orders as ords
from ledgerline.sources import read_parquet, write_parquet

# -- subtotals ----------------------------------------------------------------


def sales_report_with_subtotals(orders: DataFrame) -> DataFrame:
    """Sales by region, product and month, and every subtotal up to the grand total.

    The ``all_*`` flags say which columns a row totals over; such a column is
    NULL.  Orders are first summed per customer, so the eight groupings work
    on fewer rows, while a customer still counts once in each.
    """
    clean = ords.clean_sales(orders).filter(F.col("region").isNotNull())
    month = F.trunc("order_ts", "month").alias("order_month")
    own = clean.groupBy("region", "product", month, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    groups = {"region": "all_regions", "product": "all_products", "order_month": "all_months"}
    return (
        own.cube(*groups)
        .agg(
            *[(F.grouping(c) == 1).alias(flag) for c, flag in groups.items()],
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("amount").alias("total_amount"),
        )
        .filter("orders > 0")  # without orders there is no grand total either
    )


SALES_REPORT_WITH_SUBTOTALS_SQL = f"""
WITH o AS (
  SELECT region, product, CAST(date_trunc('month', order_ts) AS DATE) AS order_month, customer_id, amount
  FROM ({ords.CLEAN_SALES_SQL}) WHERE region IS NOT NULL)
SELECT region, product, order_month, grouping(region) = 1 AS all_regions, grouping(product) = 1 AS all_products,
       grouping(order_month) = 1 AS all_months, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(amount) AS total_amount
FROM o GROUP BY CUBE (region, product, order_month)
HAVING count(*) > 0
"""

# -- bursts ---------------------------------------------------------------------


def _joined_up(spans: DataFrame, keys: list[str], minutes: int) -> DataFrame:
    """Merge the spans of each key that begin at most ``minutes`` after the one before ends."""
    by_time = Window.partitionBy(*keys).orderBy("first_order_at", "last_order_at")
    pause = F.col("first_order_at") - F.lag("last_order_at").over(by_time)
    starts = F.coalesce(pause > F.make_dt_interval(mins=F.lit(minutes)), F.lit(True)).cast("int")
    return (
        spans.withColumn("starts", starts)
        .withColumn("burst", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            F.sum("orders").alias("orders"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def orders_near_others(orders: DataFrame, minutes: int) -> DataFrame:
    """``(customer_id, day, order_ts, amount)`` without orders that surely have no other of the customer nearby.

    Orders are compared within their day.  The first and last of a day may have
    a neighbour in another one if midnight is near enough.
    """
    by_time = Window.partitionBy("customer_id", "day").orderBy("order_ts")
    before = F.coalesce(F.lag("order_ts").over(by_time), F.col("day").cast("timestamp_ntz"))
    after = F.coalesce(F.lead("order_ts").over(by_time), F.date_add("day", 1).cast("timestamp_ntz"))
    nearest = F.least(F.col("order_ts") - before, after - F.col("order_ts"))
    return (
        orders.select("customer_id", F.to_date("order_ts").alias("day"), "order_ts", "amount")
        .withColumn("nearest", nearest)
        .filter(F.col("nearest") <= F.make_dt_interval(mins=F.lit(minutes)))
        .drop("nearest")
    )


def customer_order_bursts(orders: DataFrame, minutes: int = 30) -> DataFrame:
    """Two or more orders of a customer, each at most ``minutes`` after the one before.

    Bursts are found per customer and day.  Only a day's first and last can go
    on in a neighbouring day, so only those are compared per customer: an
    account with a tenth of all orders is spread over as many tasks as it has
    days.  Most orders stand alone; they are left out first, so that a task
    sorts its orders once and groups only the others.
    """
    placed = ords.clean_sales(orders).filter(F.col("order_ts").isNotNull())
    spans = orders_near_others(placed, minutes).select(
        "customer_id", "day", F.col("order_ts").alias("first_order_at"), F.col("order_ts").alias("last_order_at"),
        F.lit(1).alias("orders"), F.col("amount").alias("total_amount"),
    )
    daily = _joined_up(spans, ["customer_id", "day"], minutes)
    of_day = Window.partitionBy("customer_id", "day")
    edge = (F.col("burst") == 1) | (F.col("burst") == F.max("burst").over(of_day))
    daily = daily.withColumn("edge", edge)
    columns = ["customer_id", "first_order_at", "last_order_at", "orders", "total_amount"]
    inner = daily.filter(~F.col("edge")).select(*columns)
    across = _joined_up(daily.filter("edge").select(*columns), ["customer_id"], minutes).select(*columns)
    return inner.union(across).filter("orders >= 2")


CUSTOMER_ORDER_BURSTS_SQL = f"""
WITH o AS (
  SELECT customer_id, order_ts, amount,
         coalesce(order_ts - lag(order_ts) OVER w > INTERVAL 30 MINUTE, true)::INT AS starts
  FROM ({ords.CLEAN_SALES_SQL}) WHERE order_ts IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts)),
b AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_ts RANGE UNBOUNDED PRECEDING) AS burst FROM o)
SELECT customer_id, min(order_ts) AS first_order_at, max(order_ts) AS last_order_at, count(*) AS orders,
       sum(amount) AS total_amount
FROM b GROUP BY customer_id, burst HAVING count(*) >= 2
"""

# -- trailing days ----------------------------------------------------------------

#: log2 of the registers of a customer sketch; the standard error is about 0.8 %.
SKETCH_BITS = 14


def daily_region_activity(orders: DataFrame) -> DataFrame:
    """``(region, day, orders, amount, customers)``; ``customers`` is a sketch that can be merged over days."""
    clean = ords.clean_sales(orders).filter(F.col("region").isNotNull() & F.col("order_ts").isNotNull())
    # The sketch skips empty texts, so it takes a hash of the customer instead.
    return clean.groupBy("region", F.to_date("order_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("customers"),
    )


def _merged_customers(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def region_activity_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders, amount and estimated customers per region over any range of days, from daily summaries alone."""
    return summaries.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy("region").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"), _merged_customers(F.col("customers")).alias("customers")
    )


def trailing_region_activity(orders: DataFrame, summaries_path: str) -> DataFrame:
    """Job: write daily summaries per region, and report the last 7 and 28 days for each day with orders.

    Each summary counts towards its own day and the 27 after it, so the report
    reads a few rows per region and day and never the orders.
    """
    write_parquet(daily_region_activity(orders), summaries_path)
    summaries = read_parquet(orders.sparkSession, summaries_path)
    age = F.explode(F.sequence(F.lit(0), F.lit(27))).alias("age")
    counted = summaries.select("*", age).withColumn("day", F.date_add("day", F.col("age")))
    week = lambda column: F.when(F.col("age") < 7, F.col(column))
    return (
        counted.groupBy("region", "day")
        .agg(
            F.sum(week("orders")).alias("orders_7d"),
            F.sum("orders").alias("orders_28d"),
            F.sum(week("amount")).alias("amount_7d"),
            F.sum("amount").alias("amount_28d"),
            _merged_customers(week("customers")).alias("customers_7d"),
            _merged_customers(F.col("customers")).alias("customers_28d"),
            F.min("age").alias("latest"),
        )
        .filter("latest = 0")
        .drop("latest")
    )
