"""Named queries over a folder of landed tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<table>.parquet`` and returns the query's DataFrame.
Queries that write output (the sink jobs) write into fresh folders under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import aggregates
from ledgerline.plans import csv_orders
from ledgerline.plans import customers as cust
from ledgerline.plans import orders as ords
from ledgerline.plans import activity, quality, regions, retention
from ledgerline.plans import records as recs
from ledgerline.plans import tracked as trk
from ledgerline.session import fresh_dir
from ledgerline.streaming import incremental, jobs
from ledgerline.sources import read_parquet, write_csv, write_parquet
from ledgerline.sources.files import read_csv

# The raw landed tables and their columns, in table order.
RAW_TABLE_COLUMNS = {
    "sales_orders": ["order_id", "customer_id", "region", "amount", "product", "order_ts", "loaded_at"],
    "record_lines": ["source_file", "line_no", "value"],
    "order_csv_lines": ["source_file", "line_no", "line"],
    "customer_accounts": ["customer_id", "first_name", "last_name", "email", "phone", "street", "city", "state",
                          "zip_code", "country", "loyalty_points", "registration_date", "updated_at"],
    "tracked_records": ["id", "name", "category", "status", "value"],
    "product_catalog": ["product_id", "product_name", "category", "unit_price", "listed_on"],
}
RAW_TABLES = list(RAW_TABLE_COLUMNS)

TABLE_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {len(cols)} AS column_count FROM {t}"
    for t, cols in RAW_TABLE_COLUMNS.items()
)

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM {t}"
    for t, cols in RAW_TABLE_COLUMNS.items()
    for c in cols
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def _orders(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "sales_orders")


def _accounts(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "customer_accounts")


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "record_lines")


def _records(spark: SparkSession, d: str) -> DataFrame:
    return recs.loaded_sales_records(_lines(spark, d))


def _tracked(spark: SparkSession, d: str) -> DataFrame:
    return table(spark, d, "tracked_records")


# -- landed orders -----------------------------------------------------------

def sales_summary(spark: SparkSession, d: str) -> DataFrame:
    """Flagship: total amount and distinct customers per region over cleaned orders, largest first."""
    return ords.sales_summary(_orders(spark, d))


def clean_sales(spark: SparkSession, d: str) -> DataFrame:
    """Landed orders with NULL id, customer or amount dropped, one row per order_id (latest arrival)."""
    return ords.clean_sales(_orders(spark, d))


def stage_audit(spark: SparkSession, d: str) -> DataFrame:
    """Row and column counts of the raw, clean and summary stages of the sales job."""
    return ords.stage_audit(_orders(spark, d))


def read_sales_parquet(spark: SparkSession, d: str) -> DataFrame:
    """The landed orders as stored."""
    return _orders(spark, d)


def select_order_columns(spark: SparkSession, d: str) -> DataFrame:
    """customer_id and order_id of every landed order row."""
    return ords.select_order_columns(_orders(spark, d))


def rename_region_column(spark: SparkSession, d: str) -> DataFrame:
    """The landed orders with region renamed to sales_region in place."""
    return ords.rename_region_column(_orders(spark, d))


def filter_large_orders(spark: SparkSession, d: str) -> DataFrame:
    """Landed order rows with an amount above 1000 (NaN included)."""
    return ords.filter_large_orders(_orders(spark, d))


def drop_null_order_keys(spark: SparkSession, d: str) -> DataFrame:
    """Landed order rows that have both a customer_id and an amount."""
    return ords.drop_null_order_keys(_orders(spark, d))


def region_amount_totals(spark: SparkSession, d: str) -> DataFrame:
    """Sum of amount per exact region text over all landed rows."""
    return ords.region_amount_totals(_orders(spark, d))


def region_order_counts(spark: SparkSession, d: str) -> DataFrame:
    """Landed rows per exact region text, largest first."""
    return ords.region_order_counts(_orders(spark, d))


def region_customer_counts(spark: SparkSession, d: str) -> DataFrame:
    """Distinct customer_id values (NULL counted once) per exact region text."""
    return ords.region_customer_counts(_orders(spark, d))


def dedup_order_rows(spark: SparkSession, d: str) -> DataFrame:
    """The landed orders without exact repeated rows."""
    return ords.dedup_order_rows(_orders(spark, d))


def dedup_orders_by_id(spark: SparkSession, d: str) -> DataFrame:
    """One landed row per order_id (NULL ids together), latest arrival winning."""
    return ords.dedup_orders_by_id(_orders(spark, d))


def orders_by_amount(spark: SparkSession, d: str) -> DataFrame:
    """Every landed row with its 1-based position by amount, largest first."""
    return ords.orders_by_amount(_orders(spark, d))


def customer_sales_totals(spark: SparkSession, d: str) -> DataFrame:
    """Orders, amount and first and last order time per customer over cleaned orders."""
    return ords.customer_sales_totals(_orders(spark, d))


def top_customers_by_region(spark: SparkSession, d: str) -> DataFrame:
    """The ten customers with the highest cleaned amount in each region."""
    return ords.top_customers_by_region(_orders(spark, d))


def daily_region_sales(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned order count and amount per calendar day and region."""
    return ords.daily_region_sales(_orders(spark, d))


def monthly_active_customers(spark: SparkSession, d: str) -> DataFrame:
    """Distinct ordering customers and orders per calendar month."""
    return ords.monthly_active_customers(_orders(spark, d))


def repeat_customer_share(spark: SparkSession, d: str) -> DataFrame:
    """Share of a region's customers with at least two cleaned orders there."""
    return ords.repeat_customer_share(_orders(spark, d))


def multi_region_customers(spark: SparkSession, d: str) -> DataFrame:
    """Customers whose cleaned orders span two or more region texts."""
    return ords.multi_region_customers(_orders(spark, d))


def region_amount_stats(spark: SparkSession, d: str) -> DataFrame:
    """Count, min, max, mean and population spread of cleaned amounts per region."""
    return ords.region_amount_stats(_orders(spark, d))


def conflicting_order_copies(spark: SparkSession, d: str) -> DataFrame:
    """Order ids landed more than once with differing content."""
    return ords.conflicting_order_copies(_orders(spark, d))


def late_order_report(spark: SparkSession, d: str) -> DataFrame:
    """Per region: rows, rows arriving over a day late, rows arriving before the order."""
    return ords.late_order_report(_orders(spark, d))


def approx_region_customer_counts(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per region over cleaned orders."""
    return ords.approx_region_customer_counts(_orders(spark, d))


def approx_amount_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Median, 90th and 99th percentile of cleaned amounts per region."""
    return ords.approx_amount_quantiles(_orders(spark, d))


def join_orders_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Each landed order with its customer's current email, for orders with an account."""
    return ords.join_orders_accounts(_orders(spark, d), cust.latest_customer_accounts(_accounts(spark, d)))


def orphan_order_customers(spark: SparkSession, d: str) -> DataFrame:
    """Customers on cleaned orders that have no customer account."""
    return ords.orphan_order_customers(_orders(spark, d), _accounts(spark, d))


def sales_by_segment(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned orders, customers and amount per loyalty segment of the customer."""
    return ords.sales_by_segment(_orders(spark, d), cust.customer_profiles(_accounts(spark, d)))


def region_label_variants(spark: SparkSession, d: str) -> DataFrame:
    """Raw region texts grouped by their trimmed, lower-cased form."""
    return quality.region_label_variants(_orders(spark, d))


def arrival_delay_profile(spark: SparkSession, d: str) -> DataFrame:
    """Landed rows per region and arrival delay class."""
    return quality.arrival_delay_profile(_orders(spark, d))


# -- sinks over landed orders ---------------------------------------------------

def write_sales_parquet(spark: SparkSession, d: str) -> DataFrame:
    """Write the landed orders to a Parquet folder (replacing it) and read it back."""
    out = fresh_dir(spark, "sales_parquet")
    write_parquet(_orders(spark, d), out)
    return read_parquet(spark, out)


def write_clean_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write cleaned orders as CSV with a header (replacing the folder) and read them back typed."""
    out = fresh_dir(spark, "clean_csv")
    clean = ords.clean_sales(_orders(spark, d))
    write_csv(clean, out)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in clean.schema.fields)
    return read_csv(spark, out, schema=schema, multiLine="true")


def write_sales_by_region(spark: SparkSession, d: str, region: str = "North") -> DataFrame:
    """Write cleaned orders partitioned by region (replacing the tree) and read one region back."""
    out = fresh_dir(spark, "sales_by_region")
    regions.write_by_region(ords.clean_sales(_orders(spark, d)), out)
    return regions.read_region(spark, out, region)


# -- reports on regions and retention --------------------------------------------

def region_sales_canonical(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned sales per agreed region, spelling variants counted together."""
    return regions.region_sales_canonical(_orders(spark, d))


def region_sales_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Daily sales forecast per agreed region for the next four weeks, tested on the last four."""
    return regions.region_sales_forecast(_orders(spark, d))


def monthly_close_restatements(spark: SparkSession, d: str) -> DataFrame:
    """Each month's regional sales as known at its close and as known now."""
    return regions.monthly_close_restatements(_orders(spark, d))


def customer_recency_frequency_value(spark: SparkSession, d: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they ordered."""
    return retention.customer_recency_frequency_value(_orders(spark, d))


def customer_return_scores(spark: SparkSession, d: str) -> DataFrame:
    """Every customer's chance of an order in the next four weeks, tested on the last four known ones."""
    return retention.customer_return_scores(_orders(spark, d))


def sales_report_with_subtotals(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned sales by region, product and month with all subtotals."""
    return activity.sales_report_with_subtotals(_orders(spark, d))


def customer_order_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Orders that a customer placed in quick succession."""
    return activity.customer_order_bursts(_orders(spark, d))


def trailing_region_activity(spark: SparkSession, d: str) -> DataFrame:
    """Sales and customers of the last 7 and 28 days per region and day; writes daily summaries."""
    return activity.trailing_region_activity(_orders(spark, d), fresh_dir(spark, "daily_region_activity"))


def customer_retention_by_cohort(spark: SparkSession, d: str) -> DataFrame:
    """Customers still ordering in each month after their first, per month of first order."""
    return retention.customer_retention_by_cohort(_orders(spark, d))


# -- customer accounts -------------------------------------------------------

def latest_customer_accounts(spark: SparkSession, d: str) -> DataFrame:
    """The current version of each customer account."""
    return cust.latest_customer_accounts(_accounts(spark, d))


def customer_profiles(spark: SparkSession, d: str) -> DataFrame:
    """One nested profile per customer with optional address and loyalty segment."""
    return cust.customer_profiles(_accounts(spark, d))


def loyalty_segments(spark: SparkSession, d: str) -> DataFrame:
    """Every account row with its loyalty segment."""
    return cust.loyalty_segments(_accounts(spark, d))


def customer_account_validation(spark: SparkSession, d: str) -> DataFrame:
    """Distinct account rows breaking account rules, with every rule broken."""
    return cust.customer_account_validation(_accounts(spark, d))


def duplicate_email_accounts(spark: SparkSession, d: str) -> DataFrame:
    """Normalized emails held by two or more current customers."""
    return cust.duplicate_email_accounts(_accounts(spark, d))


def customer_identity_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Current customers grouped transitively through shared email or phone."""
    return cust.customer_identity_clusters(_accounts(spark, d))


def segment_distribution_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Current customers per country and loyalty segment."""
    return cust.segment_distribution_by_country(_accounts(spark, d))


def registration_cohorts(spark: SparkSession, d: str) -> DataFrame:
    """Customers and mean loyalty points per registration month."""
    return cust.registration_cohorts(_accounts(spark, d))


def loyalty_rank_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Competition rank of current customers by points within their country."""
    return cust.loyalty_rank_by_country(_accounts(spark, d))


def merged_customer_profiles(spark: SparkSession, d: str) -> DataFrame:
    """Write one profile per person and the profile of each account; return the profiles."""
    return cust.merged_customer_profiles(_accounts(spark, d), fresh_dir(spark, "merged_profiles"),
                                         fresh_dir(spark, "merged_members"))


def sales_by_segment_at_order(spark: SparkSession, d: str) -> DataFrame:
    """Write orders with the segment their customer had at the time; return sales by that segment."""
    return cust.sales_by_segment_at_order(_orders(spark, d), _accounts(spark, d), fresh_dir(spark, "segment_orders"))


def customer_account_history(spark: SparkSession, d: str) -> DataFrame:
    """Write the periods in which each state of an account was valid, and read them back."""
    out = fresh_dir(spark, "account_history")
    write_parquet(cust.customer_account_history(_accounts(spark, d)), out)
    return read_parquet(spark, out)


# -- record lines --------------------------------------------------------------

def parse_record_lines(spark: SparkSession, d: str) -> DataFrame:
    """Every raw record line as eleven typed fields plus the first failed check."""
    return recs.parsed_record_lines(_lines(spark, d))


def record_line_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Raw record lines failing parsing, with the reason."""
    return recs.record_line_rejects(_lines(spark, d))


def load_sales_records(spark: SparkSession, d: str) -> DataFrame:
    """The record loading job: valid records by sale date plus a quarantine; returns the records."""
    return recs.load_sales_records_fresh(_lines(spark, d))


def add_line_total(spark: SparkSession, d: str) -> DataFrame:
    """Valid parsed lines with quantity times unit price."""
    return recs.add_line_total(_lines(spark, d))


def record_line_replays(spark: SparkSession, d: str) -> DataFrame:
    """Record line texts that arrived in more than one file."""
    return recs.record_line_replays(_lines(spark, d))


def record_amount_mismatches(spark: SparkSession, d: str) -> DataFrame:
    """Loaded records whose total differs from quantity times unit price."""
    return recs.record_amount_mismatches(_records(spark, d))


def unknown_product_lines(spark: SparkSession, d: str) -> DataFrame:
    """Products on loaded records that are missing from the catalog."""
    return recs.unknown_product_lines(_records(spark, d), table(spark, d, "product_catalog"))


def catalog_price_deviation(spark: SparkSession, d: str) -> DataFrame:
    """Per sold catalog product: lines sold and lines off the catalog price."""
    return recs.catalog_price_deviation(_records(spark, d), table(spark, d, "product_catalog"))


def category_region_sales(spark: SparkSession, d: str) -> DataFrame:
    """Lines, quantity and amount per category and region of loaded records."""
    return recs.category_region_sales(_records(spark, d))


def sales_person_totals(spark: SparkSession, d: str) -> DataFrame:
    """Lines, distinct orders and amount per sales person of loaded records."""
    return recs.sales_person_totals(_records(spark, d))


def product_sales_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Products ranked by quantity sold in loaded records."""
    return recs.product_sales_ranking(_records(spark, d))


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of products found in one order, and how much more often than chance."""
    return recs.products_bought_together(_records(spark, d))


def category_price_stats(spark: SparkSession, d: str) -> DataFrame:
    """Line count and min, max and mean unit price per category of loaded records."""
    return recs.category_price_stats(_records(spark, d))


def approx_top_products(spark: SparkSession, d: str) -> DataFrame:
    """Products holding at least one percent of loaded records, with their counts."""
    return recs.approx_top_products(_records(spark, d))


# -- order CSV lines -----------------------------------------------------------

def order_csv_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Order CSV lines that cannot be read as a valid order, with the reason."""
    return csv_orders.order_csv_rejects(table(spark, d, "order_csv_lines"))


# -- generic tracked records ------------------------------------------------------

def active_records(spark: SparkSession, d: str) -> DataFrame:
    """id, name and value of generic records whose status is exactly 'active'."""
    return trk.active_records(_tracked(spark, d))


def category_totals(spark: SparkSession, d: str) -> DataFrame:
    """Sum of value per exact category of the generic records."""
    return trk.category_totals(_tracked(spark, d))


def status_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows and distinct ids per exact status of the generic records."""
    return trk.status_counts(_tracked(spark, d))


# -- table profiles ------------------------------------------------------------------

def table_stats(spark: SparkSession, d: str) -> DataFrame:
    """Row and column counts of every raw table."""
    return aggregates.table_stats({name: table(spark, d, name) for name in RAW_TABLES})


def column_null_profile(spark: SparkSession, d: str) -> DataFrame:
    """NULL counts of every column of every raw table."""
    return aggregates.column_null_profile({name: table(spark, d, name) for name in RAW_TABLES})


# -- incremental and streaming jobs ---------------------------------------------------

def incremental_sales_load(spark: SparkSession, d: str, runs: int = 4) -> DataFrame:
    """Clean orders loaded in ``runs`` runs cut at loaded_at values, into a fresh table."""
    src = _orders(spark, d)
    cuts = incremental.run_boundaries(src, "loaded_at", runs)
    return jobs.incremental_sales_load(src, fresh_dir(spark, "clean_orders"), cuts)


def order_change_feed(spark: SparkSession, d: str, runs: int = 4) -> DataFrame:
    """Changes that each day's load made to the cleaned orders, published in ``runs`` runs."""
    src = _orders(spark, d)
    days = sorted({cut.date() for cut in incremental.run_boundaries(src, "loaded_at", runs)})
    return jobs.order_change_feed(src, fresh_dir(spark, "order_changes"), days)


def customer_profile_upsert(spark: SparkSession, d: str, runs: int = 4) -> DataFrame:
    """Customer profiles merged in ``runs`` runs cut at updated_at values, into a fresh table."""
    src = _accounts(spark, d)
    cuts = incremental.run_boundaries(src, "updated_at", runs)
    return jobs.customer_profile_upsert(src, fresh_dir(spark, "profiles"), cuts)


def _stream(spark: SparkSession, d: str, name: str) -> DataFrame:
    """The table as a file stream source, be it one file or a folder of part files.

    A stream takes a single file only by a pattern, here one that matches the
    table's name alone; partition folders are looked for below ``d``.
    """
    d = d.rstrip("/")
    return (
        spark.readStream.schema(table(spark, d, name).schema)
        .option("basePath", d)
        .parquet(f"{d}/{{{name}.parquet}}")
    )


def streaming_sales_summary(spark: SparkSession, d: str) -> DataFrame:
    """Run the streaming summary over the landed orders to the end; return the summary table."""
    state = fresh_dir(spark, "stream_summary_state")
    q = jobs.stream_sales_summary(_stream(spark, d, "sales_orders"), state, fresh_dir(spark, "stream_summary_ckpt"))
    jobs.run_to_end(spark, q)
    return jobs.read_sales_summary(spark, state)


def streaming_orders_after_account_change(spark: SparkSession, d: str) -> DataFrame:
    """Run the account change alerts over both streams to the end; return the alerts."""
    alerts = fresh_dir(spark, "account_alerts")
    q = jobs.stream_orders_after_account_change(_stream(spark, d, "sales_orders"), _stream(spark, d, "customer_accounts"),
                                                alerts, fresh_dir(spark, "account_alerts_ckpt"))
    jobs.run_to_end(spark, q)
    return read_parquet(spark, alerts)


def streaming_record_parse(spark: SparkSession, d: str) -> DataFrame:
    """Run the streaming record load over the record lines to the end; return the records table."""
    records_out = fresh_dir(spark, "stream_records")
    qs = jobs.stream_record_parse(_stream(spark, d, "record_lines"), records_out, fresh_dir(spark, "stream_quarantine"),
                                  fresh_dir(spark, "stream_records_ckpt"))
    jobs.run_to_end(spark, *qs)
    return read_parquet(spark, records_out)
