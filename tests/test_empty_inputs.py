"""Every core job accepts an empty table and returns an empty (or all-zero) result."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import aggregates as agg
from ledgerline.operators import transforms as tx
from ledgerline.operators.components import connected_components
from ledgerline.operators.ranking import competition_rank
from ledgerline.plans import csv_orders, customers, orders, records

ORDER_SCHEMA = ("order_id string, customer_id string, region string, amount double, product string, "
                "order_ts timestamp_ntz, loaded_at timestamp_ntz")
ACCOUNT_SCHEMA = ("customer_id string, first_name string, last_name string, email string, phone string, "
                  "street string, city string, state string, zip_code string, country string, "
                  "loyalty_points int, registration_date string, updated_at timestamp_ntz")


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_order_jobs_on_empty_input(spark):
    o = empty(spark, ORDER_SCHEMA)
    for job in (orders.clean_sales, orders.sales_summary, orders.conflicting_order_copies,
                orders.top_customers_by_region, orders.approx_amount_quantiles, orders.orders_by_amount,
                orders.multi_region_customers):
        assert job(o).count() == 0
    audit = {r.stage: r.row_count for r in orders.stage_audit(o).collect()}
    assert audit == {"raw": 0, "clean": 0, "summary": 0}


def test_customer_jobs_on_empty_input(spark):
    a = empty(spark, ACCOUNT_SCHEMA)
    for job in (customers.customer_profiles, customers.customer_account_validation,
                customers.duplicate_email_accounts, customers.customer_identity_clusters,
                customers.loyalty_rank_by_country, customers.registration_cohorts):
        assert job(a).count() == 0


def test_line_jobs_on_empty_input(spark):
    lines = empty(spark, "source_file string, line_no long, value string")
    assert records.parse_record_lines(lines).count() == 0
    loaded = records.loaded_sales_records(lines)
    assert loaded.count() == 0
    assert records.approx_top_products(loaded).count() == 0
    assert records.product_sales_ranking(loaded).count() == 0
    csv_lines = empty(spark, "source_file string, line_no long, line string")
    assert csv_orders.order_csv_rejects(csv_lines).count() == 0


def test_operators_on_empty_input(spark):
    df = empty(spark, "k string, v int")
    assert tx.keep_first(df, ["k"], [("v", "desc")]).count() == 0
    assert tx.with_position(df, [F.col("v")]).count() == 0
    assert competition_rank(df, ["k"], "v").count() == 0
    assert connected_components(df.select("k"), empty(spark, "k string, link string"), "k", "link").count() == 0
    stats = agg.table_stats({"t": df}).collect()
    assert [(r.row_count, r.column_count) for r in stats] == [(0, 2)]


def test_incremental_load_of_an_empty_source(spark, tmp_path):
    import datetime as dt

    from ledgerline.streaming import jobs

    o = empty(spark, ORDER_SCHEMA)
    out = jobs.incremental_sales_load(o, str(tmp_path / "t"), [dt.datetime(2024, 1, 1)])
    assert out.count() == 0
    assert out.columns == orders.ORDER_COLUMNS
