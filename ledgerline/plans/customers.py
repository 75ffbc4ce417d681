"""Jobs over the versioned customer account export.

Input columns: ``customer_id, first_name, last_name, email, phone, street,
city, state, zip_code, country, loyalty_points, registration_date,
updated_at``.  A customer may have several versions; the one with the
greatest ``updated_at`` is current.  Rows equal in ``customer_id`` and
``updated_at`` are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.segments import loyalty_segment
from ledgerline.functions.validation import account_rule_violations, is_iso_calendar_date, trim_space
from ledgerline.operators import transforms as tx
from ledgerline.operators.components import connected_components
from ledgerline.operators.ranking import competition_rank
from ledgerline.plans import orders as ords
from ledgerline.sources import read_parquet, write_parquet

ACCOUNT_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "street", "city", "state",
    "zip_code", "country", "loyalty_points", "registration_date", "updated_at",
]
ADDRESS_PARTS = ["street", "city", "state", "zip_code", "country"]


def latest_customer_accounts(accounts: DataFrame) -> DataFrame:
    """Current version of each customer: the row with the greatest updated_at."""
    return tx.keep_first(accounts.select(*ACCOUNT_COLUMNS), ["customer_id"], [("updated_at", "desc")])


LATEST_CUSTOMER_ACCOUNTS_SQL = """
SELECT customer_id, first_name, last_name, email, phone, street, city, state, zip_code, country,
       loyalty_points, registration_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
      FROM customer_accounts) t WHERE rn = 1
"""


def address_struct() -> Column:
    """The five address parts as a struct, or NULL when all five are NULL."""
    parts = [F.col(c) for c in ADDRESS_PARTS]
    any_present = parts[0].isNotNull()
    for p in parts[1:]:
        any_present = any_present | p.isNotNull()
    return F.when(any_present, F.struct(*parts))


def to_profiles(accounts: DataFrame) -> DataFrame:
    """Flat account rows to nested profiles (no deduplication)."""
    return accounts.select(
        "customer_id", "first_name", "last_name", "email", "phone",
        address_struct().alias("address"),
        "loyalty_points",
        loyalty_segment(F.col("loyalty_points")).alias("segment"),
        "registration_date",
    )


def customer_profiles(accounts: DataFrame) -> DataFrame:
    """One nested profile per customer from its current account version."""
    return to_profiles(latest_customer_accounts(accounts))


def loyalty_segments(accounts: DataFrame) -> DataFrame:
    """Every account row with its loyalty tier."""
    return accounts.select(
        "customer_id", "updated_at", "loyalty_points", loyalty_segment(F.col("loyalty_points")).alias("segment")
    )


SEGMENT_CASE_SQL = (
    "CASE WHEN loyalty_points >= 1000 THEN 'Premium' WHEN loyalty_points >= 500 THEN 'Standard' "
    "WHEN loyalty_points IS NOT NULL THEN 'Basic' END"
)

LOYALTY_SEGMENTS_SQL = f"""
SELECT customer_id, updated_at, loyalty_points, {SEGMENT_CASE_SQL} AS segment FROM customer_accounts
"""


def customer_account_validation(accounts: DataFrame) -> DataFrame:
    """Distinct account rows breaking at least one rule, with every rule each breaks, in rule order."""
    distinct_rows = accounts.select(*ACCOUNT_COLUMNS).dropDuplicates()
    checked = distinct_rows.select("customer_id", "updated_at", account_rule_violations().alias("reasons"))
    return checked.filter(F.size("reasons") > 0)


def _normalized_email() -> Column:
    return F.lower(trim_space(F.col("email")))


def duplicate_email_accounts(accounts: DataFrame) -> DataFrame:
    """Normalized emails (trimmed, lower-cased) held by two or more current customers."""
    latest = latest_customer_accounts(accounts)
    pairs = (
        latest.select(_normalized_email().alias("email"), "customer_id")
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    return (
        pairs.groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .filter(F.col("customer_count") >= 2)
    )


def customer_identity_clusters(accounts: DataFrame) -> DataFrame:
    """Customers linked through a shared normalized email or exact phone, grouped transitively.

    cluster_id is the smallest customer_id of the cluster; cluster_size counts it.
    """
    latest = latest_customer_accounts(accounts).select("customer_id", "email", "phone")
    email_links = latest.select(
        "customer_id", F.concat(F.lit("e:"), _normalized_email()).alias("link")
    ).filter(F.col("link").isNotNull() & (F.col("link") != "e:"))
    phone_links = latest.select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("link")).filter(
        F.col("link").isNotNull() & (F.col("link") != "p:")
    )
    links = email_links.unionByName(phone_links)
    labels = connected_components(latest.select("customer_id"), links, "customer_id", "link", "cluster_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    result = labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
    return result


def _profile_country(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("country", F.col("address.country"))


def segment_distribution_by_country(accounts: DataFrame) -> DataFrame:
    profiles = _profile_country(customer_profiles(accounts))
    return profiles.groupBy("country", "segment").agg(F.count(F.lit(1)).alias("customers"))


def registration_cohorts(accounts: DataFrame) -> DataFrame:
    """Profiles per registration month with their mean loyalty points; malformed dates left out."""
    profiles = customer_profiles(accounts)
    valid = profiles.filter(is_iso_calendar_date(F.col("registration_date")))
    month = F.trunc(F.to_date("registration_date", "yyyy-MM-dd"), "month")
    return valid.groupBy(month.alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("loyalty_points").alias("avg_points")
    )


def loyalty_rank_by_country(accounts: DataFrame) -> DataFrame:
    """Competition rank of current customers by points within their country (NULL country is one group)."""
    profiles = _profile_country(customer_profiles(accounts)).filter(F.col("loyalty_points").isNotNull())
    ranked = competition_rank(profiles.select("customer_id", "country", "loyalty_points"), ["country"],
                              "loyalty_points", "points_rank")
    return ranked.select("customer_id", "country", "loyalty_points", "points_rank")


_LATEST_CTE = f"WITH latest AS ({LATEST_CUSTOMER_ACCOUNTS_SQL})\n"

SEGMENT_DISTRIBUTION_BY_COUNTRY_SQL = _LATEST_CTE + f"""
SELECT country, {SEGMENT_CASE_SQL} AS segment, count(*) AS customers
FROM latest GROUP BY 1, 2
"""

REGISTRATION_COHORTS_SQL = _LATEST_CTE + """
SELECT CAST(date_trunc('month', CAST(registration_date AS DATE)) AS DATE) AS cohort_month,
       count(*) AS customers, avg(loyalty_points) AS avg_points
FROM latest
WHERE regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(registration_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""

LOYALTY_RANK_BY_COUNTRY_SQL = _LATEST_CTE + """
SELECT customer_id, country, loyalty_points,
       CAST(rank() OVER (PARTITION BY country ORDER BY loyalty_points DESC) AS INTEGER) AS points_rank
FROM latest WHERE loyalty_points IS NOT NULL
"""

DUPLICATE_EMAIL_ACCOUNTS_SQL = _LATEST_CTE + """
SELECT email, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, customer_id FROM latest) t
WHERE email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(*) >= 2
"""

CUSTOMER_PROFILES_SQL = _LATEST_CTE + f"""
SELECT customer_id, first_name, last_name, email, phone,
       CASE WHEN street IS NULL AND city IS NULL AND state IS NULL AND zip_code IS NULL AND country IS NULL
            THEN NULL ELSE {{'street': street, 'city': city, 'state': state, 'zip_code': zip_code,
                            'country': country}} END AS address,
       loyalty_points, {SEGMENT_CASE_SQL} AS segment, registration_date
FROM latest
"""

CUSTOMER_ACCOUNT_VALIDATION_SQL = r"""
SELECT customer_id, updated_at, reasons FROM (
  SELECT customer_id, updated_at, list_filter([
    CASE WHEN e IS NULL OR e = '' THEN 'email_missing' END,
    CASE WHEN e IS NOT NULL AND e <> '' AND NOT regexp_full_match(e, '[^@\s]+@[^@\s]+\.[^@\s]+')
         THEN 'email_format' END,
    CASE WHEN loyalty_points IS NULL THEN 'points_missing' END,
    CASE WHEN loyalty_points < 0 THEN 'points_negative' END,
    CASE WHEN registration_date IS NULL
           OR NOT regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR try_strptime(registration_date, '%Y-%m-%d') IS NULL THEN 'registration_date' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT *, regexp_replace(email, '^\s+|\s+$', '', 'g') AS e FROM customer_accounts) d) t
WHERE len(reasons) > 0
"""


def customer_account_history(accounts: DataFrame) -> DataFrame:
    """The periods in which each state of an account was valid, from its first version up to the next state.

    ``valid_to`` is NULL for the current state.  Neighbouring versions that
    differ in nothing but their time are one period.
    """
    details = [c for c in ACCOUNT_COLUMNS if c not in ("customer_id", "updated_at")]
    by_time = Window.partitionBy("customer_id").orderBy("updated_at")
    state = F.struct(*details)
    starts = (
        accounts.select(*ACCOUNT_COLUMNS)
        .dropDuplicates(["customer_id", "updated_at"])
        .withColumn("same", state.eqNullSafe(F.lag(state).over(by_time)))
        .filter(~F.col("same"))
    )
    return starts.select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
        *details,
    )


CUSTOMER_ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_accounts),
s AS (
  SELECT *, row(first_name, last_name, email, phone, street, city, state, zip_code, country, loyalty_points,
                registration_date)::VARCHAR AS details FROM v),
p AS (
  SELECT *, lag(details) OVER (PARTITION BY customer_id ORDER BY updated_at) AS before FROM s)
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       first_name, last_name, email, phone, street, city, state, zip_code, country, loyalty_points, registration_date
FROM p WHERE before IS DISTINCT FROM details
"""


def merged_customer_profiles(accounts: DataFrame, profiles_path: str, members_path: str) -> DataFrame:
    """Job: write one profile per person, and the profile that each account went to.

    Accounts belong to one person as in :func:`customer_identity_clusters`.
    Each detail comes from the latest account that has it, the address as a
    whole; points are added up.  Both tables are replaced.
    """
    spark = accounts.sparkSession
    clusters = customer_identity_clusters(accounts).select("customer_id", F.col("cluster_id").alias("merged_id"))
    write_parquet(clusters, members_path)
    current = latest_customer_accounts(accounts).withColumn("address", address_struct())
    members = current.join(read_parquet(spark, members_path), "customer_id")
    age = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz") - F.col("updated_at")

    def latest(column: str) -> Column:
        known = F.col(column).isNotNull() if column == "address" else F.col(column) != ""
        return F.min(F.when(known, F.struct(age.alias("age"), "customer_id", F.col(column).alias("value"))))["value"].alias(column)

    points = F.sum(F.col("loyalty_points").cast("long"))
    merged = members.groupBy("merged_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        *[latest(c) for c in ("first_name", "last_name", "email", "phone", "address")],
        points.alias("loyalty_points"),
        loyalty_segment(points).alias("segment"),
        latest("registration_date"),
    )
    write_parquet(merged.withColumnRenamed("merged_id", "customer_id"), profiles_path)
    return read_parquet(spark, profiles_path)


NO_SEGMENT = "Unknown"


def orders_with_segment(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned orders with the loyalty segment that their customer had when ordering, else 'Unknown'.

    A customer's changes of segment, of which there are few, are gathered in
    one row, so the join keeps one row per order and each order picks the last
    change before it.
    """
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    segment = F.coalesce(loyalty_segment(F.col("loyalty_points")), F.lit(NO_SEGMENT))
    changes = (
        customer_account_history(accounts)
        .select("customer_id", "valid_from", segment.alias("segment"))
        .withColumn("before", F.lag("segment").over(by_time))
        .filter(~F.col("segment").eqNullSafe(F.col("before")))
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("valid_from", "segment"))).alias("changes"))
    )
    earlier = F.filter("changes", lambda change: change["valid_from"] <= F.col("order_ts"))
    then = F.try_element_at(earlier, F.lit(-1))["segment"]
    joined = ords.clean_sales(orders).join(changes, "customer_id", "left")
    return joined.select(*ords.ORDER_COLUMNS, F.coalesce(then, F.lit(NO_SEGMENT)).alias("segment"))


def sales_by_segment_at_order(orders: DataFrame, accounts: DataFrame, orders_path: str) -> DataFrame:
    """Job: write the cleaned orders with the customer's segment at the time, and report sales by it."""
    write_parquet(orders_with_segment(orders, accounts), orders_path)
    return read_parquet(orders.sparkSession, orders_path).groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("total_amount"),
    )


SALES_BY_SEGMENT_AT_ORDER_SQL = f"""
WITH h AS ({CUSTOMER_ACCOUNT_HISTORY_SQL})
SELECT coalesce({SEGMENT_CASE_SQL}, 'Unknown') AS segment, count(*) AS orders,
       count(DISTINCT o.customer_id) AS customers, sum(amount) AS total_amount
FROM ({ords.CLEAN_SALES_SQL}) o
LEFT JOIN h ON h.customer_id = o.customer_id AND order_ts >= valid_from AND (order_ts < valid_to OR valid_to IS NULL)
GROUP BY 1
"""
