"""Customer retention reports over cleaned orders: value scores, cohorts, and the chance of another order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import competition_rank
from ledgerline.plans import orders as ords
from ledgerline.session import checkpoint_root


def customer_recency_frequency_value(orders: DataFrame) -> DataFrame:
    """Every customer with a score from 1 (worst fifth) to 5 (best fifth) for each of three measures.

    ``recency_days`` counts whole days from the customer's last order to the
    last order of all; it and its score are NULL for customers without order
    times.  Customers with equal values have equal scores: a score depends on
    the share of customers who do strictly worse.
    """
    checkpoint_root(orders.sparkSession)
    totals = ords.customer_sales_totals(orders).checkpoint()
    latest = totals.select(F.max("last_order_ts")).scalar()
    scored = totals.select(
        "customer_id",
        F.date_part(F.lit("DAY"), latest - F.col("last_order_ts")).cast("int").alias("recency_days"),
        "order_count",
        F.round("total_amount", 2).alias("total_amount"),
    ).checkpoint()
    measures = {"recency_days": "recency_score", "order_count": "frequency_score", "total_amount": "value_score"}
    counts = scored.agg(*[F.count(c).alias(f"{c}_n") for c in measures])
    for value, score in measures.items():
        # Many days since the last order are bad; many orders and a high amount are good.
        scored = competition_rank(scored, [], value, score, ascending=value != "recency_days")
    scores = [
        (F.floor(5 * (F.col(score) - 1) / F.col(f"{value}_n")) + 1).cast("int").alias(score)
        for value, score in measures.items()
    ]
    return scored.join(F.broadcast(counts)).select("customer_id", *measures, *scores).select(
        "customer_id", "recency_days", "order_count", "total_amount", *measures.values()
    )


CUSTOMER_RECENCY_FREQUENCY_VALUE_SQL = f"""
WITH t AS (
  SELECT customer_id, count(*) AS order_count, round(sum(amount), 2) AS total_amount, max(order_ts) AS last_ts
  FROM ({ords.CLEAN_SALES_SQL}) GROUP BY customer_id),
r AS (
  SELECT *, CAST(floor(epoch((SELECT max(last_ts) FROM t) - last_ts) / 86400) AS INTEGER) AS recency_days FROM t)
SELECT customer_id, recency_days, order_count, total_amount,
  CASE WHEN recency_days IS NOT NULL THEN
    CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1)) // count(recency_days) OVER () AS INTEGER)
  END AS recency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY order_count) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + (5 * (rank() OVER (ORDER BY total_amount) - 1)) // count(*) OVER () AS INTEGER) AS value_score
FROM r
"""


def customer_retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Active customers, amount and retention per month of first order and months since then.

    Orders are totalled per customer and month first, so a customer is at most
    one row a month from there on.  Months without orders are included up to
    the last month of all orders.
    """
    checkpoint_root(orders.sparkSession)
    month = F.trunc("order_ts", "month")
    active = (
        ords.clean_sales(orders)
        .filter(F.col("order_ts").isNotNull())
        .groupBy("customer_id", month.alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("amount").alias("total_amount"))
        .checkpoint()
    )
    last = active.select(F.max(F.add_months("cohort_month", F.col("months_since")))).scalar()
    months = F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))
    cohorts = active.filter("months_since = 0").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"), F.explode(months).alias("months_since")
    )
    found = F.coalesce("active_customers", F.lit(0))
    return cohorts.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        found.alias("active_customers"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        (found / F.col("cohort_customers")).alias("retention"),
    )


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH o AS (
  SELECT customer_id, amount, CAST(date_trunc('month', order_ts) AS DATE) AS month
  FROM ({ords.CLEAN_SALES_SQL}) WHERE order_ts IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
c AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY cohort_month),
g AS (
  SELECT cohort_month, cohort_customers, CAST(unnest(range(
    datediff('month', cohort_month, (SELECT max(month) FROM o)) + 1)) AS INTEGER) AS months_since FROM c),
a AS (
  SELECT cohort_month, datediff('month', cohort_month, month) AS months_since,
         count(DISTINCT customer_id) AS active_customers, sum(amount) AS total_amount
  FROM o JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, cohort_customers, coalesce(active_customers, 0) AS active_customers,
       coalesce(total_amount, 0) AS total_amount, coalesce(active_customers, 0) / cohort_customers AS retention
FROM g LEFT JOIN a USING (cohort_month, months_since)
"""


#: Days of a period, periods looked back on for a customer's activity, orders from which on customers are
#: alike, periods that the chances are learned from, and how many average customers each group starts with.
PERIOD_DAYS, LOOK_BACK, MOST_ORDERS, LEARNED_PERIODS, AVERAGE_CUSTOMERS = 28, 12, 12, 6, 5


def _return_chances(seen: dict[tuple[int, int], tuple[int, int]], period: int) -> list[float]:
    """Share of customers who ordered, by their earlier orders, over the periods before ``period``."""
    groups = [[0, 0] for _ in range(MOST_ORDERS + 1)]
    for (before, earlier_orders), (customers, returned) in seen.items():
        if period < before <= period + LEARNED_PERIODS:
            groups[earlier_orders][0] += customers
            groups[earlier_orders][1] += returned
    average = sum(r for _, r in groups) / max(1, sum(n for n, _ in groups))
    return [(r + AVERAGE_CUSTOMERS * average) / (n + AVERAGE_CUSTOMERS) for n, r in groups]


def customer_return_scores(orders: DataFrame) -> DataFrame:
    """Every customer's chance of an order in the next four weeks, and a test on the last four known weeks.

    Customers with equally many orders in the twelve periods of four weeks
    before are taken to return alike; the six latest periods known by then
    show how often.  The test learns from days before the tested weeks only.
    ``test_probability`` and ``returned`` are NULL for customers who were new
    in the tested weeks.  Only counts per group pass the driver.
    """
    checkpoint_root(orders.sparkSession)
    clean = ords.clean_sales(orders).filter(F.col("order_ts").isNotNull()).select("customer_id", F.to_date("order_ts").alias("day"))
    days = clean.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders")).checkpoint()
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    # Period 0 ends with the last day of all, period 1 comes before it, and -1 is the future.
    period = F.floor(F.datediff(last, "day") / PERIOD_DAYS)
    periods = range(-1, LEARNED_PERIODS + 1)
    measures = [
        F.struct(
            F.lit(p).alias("period"),
            F.least(F.coalesce(F.sum(F.when(period.between(p + 1, p + LOOK_BACK), F.col("orders"))), F.lit(0)),
                    F.lit(MOST_ORDERS)).cast("int").alias("earlier_orders"),
            F.max(period == p).alias("returned"),
            F.max(period > p).alias("known"),
        )
        for p in periods
    ]
    customers = days.groupBy("customer_id").agg(F.array(*measures).alias("periods")).checkpoint()
    counts = (
        customers.select(F.inline("periods")).filter("known").groupBy("period", "earlier_orders")
        .agg(F.count(F.lit(1)), F.count_if("returned")).collect()
    )
    seen = {(period, earlier): (n, returned) for period, earlier, n, returned in counts}

    def chance(period: int):
        rates = F.array(*map(F.lit, _return_chances(seen, period)))
        return rates[F.col("periods")[period + 1]["earlier_orders"]]

    tested = F.col("periods")[1]
    return customers.select(
        "customer_id",
        chance(-1).alias("return_probability"),
        F.when(tested["known"], chance(0)).alias("test_probability"),
        F.when(tested["known"], tested["returned"]).alias("returned"),
    )
