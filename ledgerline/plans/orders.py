"""Jobs over landed sales orders: cleaning, the regional sales summary and order reports.

Input is the landed orders table: ``order_id, customer_id, region, amount,
product, order_ts, loaded_at``.  Text is compared exactly everywhere: case,
padding and accents make different regions and customers.

Each job has a DuckDB statement beside it (``*_SQL``) stating the same
result over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import aggregates as agg
from ledgerline.operators import transforms as tx
from ledgerline.session import checkpoint_root

ORDER_COLUMNS = ["order_id", "customer_id", "region", "amount", "product", "order_ts", "loaded_at"]

# Survivor of several rows of one order: the latest arrival, then the
# smallest amount, customer_id, region, product and order_ts, NULLs last.
SURVIVOR_ORDER = [("loaded_at", "desc"), "amount", "customer_id", "region", "product", "order_ts"]

# -- cleaning ---------------------------------------------------------------


def latest_per_order(orders: DataFrame) -> DataFrame:
    """One row per order_id (NULL ids form one group), the latest arrival winning."""
    return tx.keep_first(orders.select(*ORDER_COLUMNS), ["order_id"], SURVIVOR_ORDER)


def clean_sales(orders: DataFrame) -> DataFrame:
    """Drop orders lacking an id, customer or amount, then keep one row per order_id.

    NaN amounts and empty strings are not NULL and stay.  Applying it to its
    own output changes nothing.
    """
    kept = tx.drop_nulls(orders.select(*ORDER_COLUMNS), "order_id", "customer_id", "amount")
    return tx.keep_first(kept, ["order_id"], SURVIVOR_ORDER)


CLEAN_SALES_SQL = """
SELECT order_id, customer_id, region, amount, product, order_ts, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, amount ASC NULLS LAST,
         customer_id ASC NULLS LAST, region ASC NULLS LAST, product ASC NULLS LAST,
         order_ts ASC NULLS LAST) AS rn
  FROM sales_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL) t
WHERE rn = 1
"""

DEDUP_ORDERS_BY_ID_SQL = """
SELECT order_id, customer_id, region, amount, product, order_ts, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, amount ASC NULLS LAST,
         customer_id ASC NULLS LAST, region ASC NULLS LAST, product ASC NULLS LAST,
         order_ts ASC NULLS LAST) AS rn
  FROM sales_orders) t
WHERE rn = 1
"""


def _with_clean(body: str) -> str:
    return f"WITH clean_sales AS ({CLEAN_SALES_SQL})\n{body}"


# -- flagship ---------------------------------------------------------------


def sales_summary(orders: DataFrame) -> DataFrame:
    """Total amount and distinct customers per region over cleaned orders, largest total first.

    The NULL region is dropped after cleaning.  One aggregate computes both
    measures, so the cleaned orders are scanned and shuffled once.
    """
    clean = clean_sales(orders).filter(F.col("region").isNotNull())
    return summarize_regions(clean)


def summarize_regions(clean: DataFrame) -> DataFrame:
    """``(region, total_amount, customer_count)`` over already-cleaned orders with a region."""
    totals = clean.groupBy("region").agg(
        F.sum("amount").alias("total_amount"), F.count_distinct("customer_id").alias("customer_count")
    )
    return tx.sort_desc(totals, "total_amount", "region")


SALES_SUMMARY_SQL = _with_clean("""
SELECT region, sum(amount) AS total_amount, count(DISTINCT customer_id) AS customer_count
FROM clean_sales WHERE region IS NOT NULL GROUP BY region
""")


def stage_audit(orders: DataFrame) -> DataFrame:
    """Row and column counts of the raw, clean and summary stages of the sales job."""
    raw = orders.select(*ORDER_COLUMNS)
    return agg.stage_audit([("raw", raw), ("clean", clean_sales(raw)), ("summary", sales_summary(raw))])


STAGE_AUDIT_SQL = _with_clean("""
SELECT 0 AS step, 'raw' AS stage, count(*) AS row_count, 7 AS column_count FROM sales_orders
UNION ALL SELECT 1, 'clean', count(*), 7 FROM clean_sales
UNION ALL SELECT 2, 'summary', count(DISTINCT region), 3 FROM clean_sales WHERE region IS NOT NULL
""")

# -- simple table operators over the landed orders --------------------------

READ_SALES_PARQUET_SQL = "SELECT * FROM sales_orders"


def select_order_columns(orders: DataFrame) -> DataFrame:
    """customer_id then order_id of every row, repeats and NULLs included."""
    return tx.select_columns(orders, "customer_id", "order_id")


SELECT_ORDER_COLUMNS_SQL = "SELECT customer_id, order_id FROM sales_orders"


def rename_region_column(orders: DataFrame) -> DataFrame:
    """The landed orders with ``region`` called ``sales_region``."""
    return tx.rename_column(orders, "region", "sales_region")


RENAME_REGION_COLUMN_SQL = """
SELECT order_id, customer_id, region AS sales_region, amount, product, order_ts, loaded_at FROM sales_orders
"""


def filter_large_orders(orders: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Rows with amount above ``threshold``; NaN counts as larger than every number.

    Some writers leave NaN out of a Parquet file's value ranges, so the scan
    must not skip blocks by the threshold alone.
    """
    return tx.filter_rows(orders, (F.col("amount") > F.lit(threshold)) | F.isnan("amount"))


FILTER_LARGE_ORDERS_SQL = "SELECT * FROM sales_orders WHERE amount > 1000"


def drop_null_order_keys(orders: DataFrame) -> DataFrame:
    """Rows with both a customer_id and an amount; NaN and blank texts stay."""
    return tx.drop_nulls(orders, "customer_id", "amount")


DROP_NULL_ORDER_KEYS_SQL = "SELECT * FROM sales_orders WHERE customer_id IS NOT NULL AND amount IS NOT NULL"


def region_amount_totals(orders: DataFrame) -> DataFrame:
    """Sum of amount per exact region text; the NULL region is a group."""
    return agg.group_sum(orders, "region", "amount", "total_amount")


REGION_AMOUNT_TOTALS_SQL = "SELECT region, sum(amount) AS total_amount FROM sales_orders GROUP BY region"


def region_order_counts(orders: DataFrame) -> DataFrame:
    """Rows per exact region text, largest count first, ties by region."""
    return agg.group_count(orders, "region")


REGION_ORDER_COUNTS_SQL = "SELECT region, count(*) AS count FROM sales_orders GROUP BY region"


def region_customer_counts(orders: DataFrame) -> DataFrame:
    """Distinct customer_id texts per region, a NULL customer counting as one value."""
    return agg.group_count_distinct(orders, "region", "customer_id", "customer_count")


REGION_CUSTOMER_COUNTS_SQL = """
SELECT region, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customer_count
FROM sales_orders GROUP BY region
"""


def dedup_order_rows(orders: DataFrame) -> DataFrame:
    """Every distinct row once; NULLs compare equal."""
    return tx.dedup_rows(orders.select(*ORDER_COLUMNS))


DEDUP_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM sales_orders"


def dedup_orders_by_id(orders: DataFrame) -> DataFrame:
    """One row per order_id with no NULL filtering; the NULL ids together yield one row."""
    return latest_per_order(orders)


def orders_by_amount(orders: DataFrame) -> DataFrame:
    """Every row with its 1-based position in descending amount order (NaN first, NULL last).

    Equal amounts are ordered by order_id; rows equal in both are interchangeable.
    """
    sort_cols = [F.col("amount").desc_nulls_last(), F.col("order_id").asc_nulls_last()]
    return tx.with_position(orders.select("order_id", "amount"), sort_cols, "position")


ORDERS_BY_AMOUNT_SQL = """
SELECT order_id, amount, row_number() OVER (ORDER BY amount DESC NULLS LAST, order_id ASC NULLS LAST,
       customer_id ASC NULLS LAST, region ASC NULLS LAST, product ASC NULLS LAST,
       order_ts ASC NULLS LAST, loaded_at ASC NULLS LAST) AS position
FROM sales_orders
"""


def conflicting_order_copies(orders: DataFrame) -> DataFrame:
    """Order ids landed more than once with differing content.

    Rows are first counted per distinct version (a partial aggregate), then
    versions per order_id, so exact repeats never travel twice.
    """
    versions = (
        orders.select(*ORDER_COLUMNS)
        .filter(F.col("order_id").isNotNull())
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("version_count") >= 2)
    )


CONFLICTING_ORDER_COPIES_SQL = """
WITH v AS (SELECT order_id, customer_id, region, amount, product, order_ts, loaded_at, count(*) AS copies
           FROM sales_orders WHERE order_id IS NOT NULL
           GROUP BY order_id, customer_id, region, amount, product, order_ts, loaded_at)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM v GROUP BY order_id HAVING count(*) >= 2
"""


def late_order_report(orders: DataFrame) -> DataFrame:
    """Per region: rows, rows loaded more than 24 hours after order_ts, rows loaded before it."""
    late = F.col("loaded_at") > F.col("order_ts") + F.expr("INTERVAL 24 HOURS")
    early = F.col("loaded_at") < F.col("order_ts")
    return orders.groupBy("region").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("order_ts").isNotNull() & late).alias("late_rows"),
        F.count_if(F.col("order_ts").isNotNull() & early).alias("early_rows"),
    )


LATE_ORDER_REPORT_SQL = """
SELECT region, count(*) AS row_count,
       count(*) FILTER (WHERE order_ts IS NOT NULL AND loaded_at > order_ts + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE order_ts IS NOT NULL AND loaded_at < order_ts) AS early_rows
FROM sales_orders GROUP BY region
"""

# -- reports over cleaned orders ---------------------------------------------


def customer_sales_totals(orders: DataFrame) -> DataFrame:
    """Orders, amount and first and last order time per customer over cleaned orders."""
    return (
        clean_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").alias("total_amount"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


CUSTOMER_SALES_TOTALS_SQL = _with_clean("""
SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM clean_sales GROUP BY customer_id
""")


def top_customers_by_region(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest cleaned amount per region.

    The per-region ``row_number() <= k`` filter lets Spark keep only the top
    ``k`` of each region in every partition before the shuffle.
    """
    totals = (
        clean_sales(orders)
        .filter(F.col("region").isNotNull())
        .groupBy("region", "customer_id")
        .agg(F.sum("amount").alias("total_amount"))
    )
    w = Window.partitionBy("region").orderBy(F.col("total_amount").desc(), F.col("customer_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int"), "customer_id", "total_amount")
    )


TOP_CUSTOMERS_BY_REGION_SQL = _with_clean("""
SELECT region, CAST(rank AS INTEGER) AS rank, customer_id, total_amount FROM (
  SELECT region, customer_id, total_amount,
         row_number() OVER (PARTITION BY region ORDER BY total_amount DESC, customer_id) AS rank
  FROM (SELECT region, customer_id, sum(amount) AS total_amount FROM clean_sales
        WHERE region IS NOT NULL GROUP BY region, customer_id) t) r
WHERE rank <= 10
""")


def daily_region_sales(orders: DataFrame) -> DataFrame:
    """Cleaned orders and amount per calendar day of order_ts (no zone shift) and region."""
    clean = clean_sales(orders).filter(F.col("region").isNotNull() & F.col("order_ts").isNotNull())
    return clean.groupBy(F.to_date("order_ts").alias("order_date"), "region").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    )


DAILY_REGION_SALES_SQL = _with_clean("""
SELECT CAST(order_ts AS DATE) AS order_date, region, count(*) AS orders, sum(amount) AS total_amount
FROM clean_sales WHERE region IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2
""")


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct customers and orders per calendar month of order_ts over cleaned orders."""
    clean = clean_sales(orders).filter(F.col("order_ts").isNotNull())
    return clean.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("orders")
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = _with_clean("""
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(DISTINCT customer_id) AS active_customers,
       count(*) AS orders
FROM clean_sales WHERE order_ts IS NOT NULL GROUP BY 1
""")


def _region_customer_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders per region and customer."""
    return (
        clean_sales(orders)
        .filter(F.col("region").isNotNull())
        .groupBy("region", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def repeat_customer_share(orders: DataFrame) -> DataFrame:
    """Share of each region's customers with two or more cleaned orders there."""
    per_customer = _region_customer_orders(orders)
    return (
        per_customer.groupBy("region")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers"))
        .withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))
    )


REPEAT_CUSTOMER_SHARE_SQL = _with_clean("""
SELECT region, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_share
FROM (SELECT region, customer_id, count(*) AS n FROM clean_sales WHERE region IS NOT NULL
      GROUP BY region, customer_id) t
GROUP BY region
""")


def multi_region_customers(orders: DataFrame) -> DataFrame:
    """Customers with cleaned orders in two or more region texts, with those regions sorted."""
    pairs = _region_customer_orders(orders)
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("region_count"), F.array_sort(F.collect_list("region")).alias("regions"))
        .filter(F.col("region_count") >= 2)
    )


MULTI_REGION_CUSTOMERS_SQL = _with_clean("""
SELECT customer_id, count(*) AS region_count, list_sort(list(region)) AS regions
FROM (SELECT DISTINCT customer_id, region FROM clean_sales WHERE region IS NOT NULL) t
GROUP BY customer_id HAVING count(*) >= 2
""")


def region_amount_stats(orders: DataFrame) -> DataFrame:
    """Count, range, mean and population spread of cleaned amounts per region."""
    clean = clean_sales(orders).filter(F.col("region").isNotNull())
    return clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("avg_amount"),
        F.stddev_pop("amount").alias("stddev_amount"),
    )


REGION_AMOUNT_STATS_SQL = _with_clean("""
SELECT region, count(*) AS orders, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(amount) AS avg_amount, stddev_pop(amount) AS stddev_amount
FROM clean_sales WHERE region IS NOT NULL GROUP BY region
""")


def approx_region_customer_counts(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per region (default 1% standard error)."""
    clean = clean_sales(orders).filter(F.col("region").isNotNull())
    return clean.groupBy("region").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned amounts per region, by nearest rank ``round(q * n)``.

    Distinct amounts with their counts are sorted across partitions.  Their
    running count is that of the partition plus all rows of the region in
    earlier partitions, so no region has to fit one task.
    """
    checkpoint_root(orders.sparkSession)
    clean = clean_sales(orders).filter(F.col("region").isNotNull())
    counts = (
        clean.groupBy("region", "amount")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("region", "amount")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    by_part = Window.partitionBy("region").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("region", "part").agg(F.sum("n").alias("rows")).select(
        "region",
        "part",
        F.coalesce(F.sum("rows").over(by_part), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy("region")).alias("orders"),
    )
    running = F.sum("n").over(Window.partitionBy("region", "part").orderBy("amount"))
    ranked = counts.join(parts, ["region", "part"]).withColumn("upto", F.col("before") + running)

    def nearest(q: float) -> Column:
        rank = F.greatest(F.lit(1), F.round(F.col("orders") * F.lit(q)).cast("long"))
        return F.min(F.when(F.col("upto") >= rank, F.col("amount")))

    names = ["p50", "p90", "p99"]
    return ranked.groupBy("region", "orders").agg(
        *[nearest(q).alias(name) for name, q in zip(names, QUANTILES, strict=True)]
    )


# -- joins with customer accounts -------------------------------------------


def join_orders_accounts(orders: DataFrame, latest_accounts: DataFrame) -> DataFrame:
    """Each order with a non-NULL customer_id matching an account, with that account's current email."""
    emails = latest_accounts.select("customer_id", "email")
    return tx.join_using(orders.filter(F.col("customer_id").isNotNull()), emails, "customer_id").select(
        "customer_id", "order_id", "email"
    )


def orphan_order_customers(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers on cleaned orders that match no account customer_id exactly.

    Orders are totalled per customer before the join, so a customer with very
    many orders is one row there.
    """
    return _customer_totals(orders).join(accounts.select("customer_id"), "customer_id", "left_anti")


def _customer_totals(orders: DataFrame) -> DataFrame:
    return clean_sales(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    )


ORPHAN_ORDER_CUSTOMERS_SQL = _with_clean("""
SELECT customer_id, count(*) AS orders, sum(amount) AS total_amount FROM clean_sales c
WHERE NOT EXISTS (SELECT 1 FROM customer_accounts a WHERE a.customer_id = c.customer_id)
GROUP BY customer_id
""")


def sales_by_segment(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cleaned orders per loyalty segment of the ordering customer's profile.

    Orders are totalled per customer before the join, as each customer has one
    profile.
    """
    return (
        _customer_totals(orders)
        .join(profiles.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


JOIN_ORDERS_ACCOUNTS_SQL = """
WITH latest AS (
  SELECT customer_id, email FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customer_accounts) a
  WHERE rn = 1)
SELECT o.customer_id, o.order_id, l.email FROM sales_orders o JOIN latest l ON o.customer_id = l.customer_id
"""

SALES_BY_SEGMENT_SQL = _with_clean("""
, latest AS (
  SELECT customer_id, loyalty_points FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM customer_accounts) a
  WHERE rn = 1)
SELECT CASE WHEN l.loyalty_points >= 1000 THEN 'Premium' WHEN l.loyalty_points >= 500 THEN 'Standard'
            WHEN l.loyalty_points IS NOT NULL THEN 'Basic' END AS segment,
       count(*) AS orders, count(DISTINCT c.customer_id) AS customers, sum(c.amount) AS total_amount
FROM clean_sales c JOIN latest l ON c.customer_id = l.customer_id
GROUP BY 1
""")
