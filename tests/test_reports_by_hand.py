"""Reports over a few made-up orders, accounts and records, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import transforms as tx
from ledgerline.plans import customers as cust
from ledgerline.plans import orders as ords
from ledgerline.plans import quality, retention
from ledgerline.plans import records as recs
from tests.test_customer_rules import SCHEMA as ACCOUNT_SCHEMA
from tests.test_customer_rules import account
from tests.test_order_reports import SCHEMA as ORDER_SCHEMA
from tests.test_record_reports import RECORD_SCHEMA, record

JAN, FEB, MAR = dt.datetime(2024, 1, 30, 12), dt.datetime(2024, 2, 3, 12), dt.datetime(2024, 3, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def orders(spark):
    """Ana orders in January and March, Bo once in February; O2 is corrected in February."""
    rows = [
        ("O1", "ana", "North", 10.0, "p", JAN, JAN + HOUR),
        ("O2", "ana", "North", 20.0, "p", JAN, JAN + HOUR),
        ("O2", "ana", "South", 25.0, "p", JAN, FEB),
        ("O3", "bo", "South", 5.0, "q", FEB, FEB + HOUR),
        ("O4", "ana", " north", 2.0, "q", MAR, MAR),
        ("O5", " bo", None, 1.0, "q", None, MAR),
        ("O6", None, "North", 9.0, "q", MAR, MAR),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


@pytest.fixture(scope="module")
def accounts(spark):
    home = ("1 St", None, None, None, "PT")
    rows = [
        account("ana", email="old@x.io", points=400, reg="2024-01-31"),
        account("ana", email="new@x.io", points=600, reg="2024-01-31", hours=1, address=home),
        account("ana", email="new@x.io", points=600, reg="2024-01-31", hours=2, address=home),
        account("bo", email=None, points=None, reg="2024-01-01"),
        account("cy", points=2000, reg="31/01/2024", address=home),
    ]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def same(df, want):
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_orders_with_the_current_email(orders, accounts):
    got = ords.join_orders_accounts(orders, cust.latest_customer_accounts(accounts))
    assert got.columns == ["customer_id", "order_id", "email"]
    same(got, [("ana", "O1", "new@x.io"), ("ana", "O2", "new@x.io"), ("ana", "O2", "new@x.io"), ("bo", "O3", None), ("ana", "O4", "new@x.io")])


def test_customers_without_an_account(orders, accounts):
    same(ords.orphan_order_customers(orders, accounts), [(" bo", 1, 1.0)])


def test_sales_by_current_segment(orders, accounts):
    same(ords.sales_by_segment(orders, cust.customer_profiles(accounts)), [("Standard", 3, 1, 37.0), (None, 1, 1, 5.0)])


def test_sales_per_customer_day_month_and_region(orders):
    same(ords.customer_sales_totals(orders), [("ana", 3, 37.0, JAN, MAR), ("bo", 1, 5.0, FEB, FEB), (" bo", 1, 1.0, None, None)])
    days = [t.date() for t in (JAN, FEB, MAR)]
    same(ords.daily_region_sales(orders), [(days[0], "North", 1, 10.0), (days[0], "South", 1, 25.0), (days[1], "South", 1, 5.0), (days[2], " north", 1, 2.0)])
    firsts = [d.replace(day=1) for d in days]
    same(ords.monthly_active_customers(orders), [(firsts[0], 1, 2), (firsts[1], 1, 1), (firsts[2], 1, 1)])
    same(ords.region_amount_stats(orders), [("North", 1, 10.0, 10.0, 10.0, 0.0), ("South", 2, 5.0, 25.0, 15.0, 10.0), (" north", 1, 2.0, 2.0, 2.0, 0.0)])


def test_customer_scores_and_cohorts(orders):
    # From 3 February 12:00 to 1 March 00:00 are 26 whole days.
    want = [("ana", 0, 3, 37.0, 3, 4, 4), ("bo", 26, 1, 5.0, 1, 1, 2), (" bo", None, 1, 1.0, None, 1, 1)]
    same(retention.customer_recency_frequency_value(orders), want)
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    want = [(jan, 0, 1, 1, 35.0, 1.0), (jan, 1, 1, 0, 0.0, 0.0), (jan, 2, 1, 1, 2.0, 1.0), (feb, 0, 1, 1, 5.0, 1.0), (feb, 1, 1, 0, 0.0, 0.0)]
    same(retention.customer_retention_by_cohort(orders), want)


def test_accounts_per_state_month_and_country(accounts):
    history = cust.customer_account_history(accounts).filter("customer_id = 'ana'").select("valid_from", "valid_to", "email")
    start = dt.datetime(2025, 1, 1)
    same(history, [(start, start + HOUR, "old@x.io"), (start + HOUR, None, "new@x.io")])
    same(cust.registration_cohorts(accounts), [(dt.date(2024, 1, 1), 2, 600.0)])
    same(cust.segment_distribution_by_country(accounts), [("PT", "Standard", 1), (None, None, 1), ("PT", "Premium", 1)])


def test_region_texts_and_delays(orders):
    same(quality.region_label_variants(orders), [("north", "North", 3, 2), ("north", " north", 1, 2), ("south", "South", 2, 1), (None, None, 1, 1)])
    want = [("North", "1h_to_24h", 2), ("South", "1d_to_7d", 1), ("South", "1h_to_24h", 1), (" north", "under_1h", 1), (None, "no_order_time", 1), ("North", "under_1h", 1)]
    same(quality.arrival_delay_profile(orders), want)


def test_products_and_prices(spark):
    rows = [record("O1", "a", 1, 2.0, 2.0), record("O1", "b", 1, 4.0, 4.0), record("O1", "b", 1, 6.0, 6.0, category="home"),
            record("O2", "a", 1, 3.0, 3.0), record("O3", "c", 1, 1.0, 1.0), record("", "b", 1, 1.0, 1.0)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    same(recs.products_bought_together(records), [("a", "b", 1, 2, 1, 1.5)])
    same(recs.category_price_stats(records), [("Home", 5, 1.0, 4.0, 2.2), ("home", 1, 6.0, 6.0, 6.0)])


def test_add_column_appends_or_replaces(spark):
    table = spark.createDataFrame([(2, 3)], "a int, b int")
    assert tuple(tx.add_column(table, "c", table.a * table.b).first()) == (2, 3, 6)
    replaced = tx.add_column(table, "a", table.a + 1)
    assert replaced.columns == ["a", "b"] and tuple(replaced.first()) == (3, 3)


def test_line_totals(spark):
    line = "O1,C1,PROD-1,pen,office,3,1.5,9.9,2024-05-06 07:08:09,West,Kim"
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, "junk")], "source_file string, line_no long, value string")
    same(recs.add_line_total(lines), [("f", 1, 3, 1.5, 4.5)])


def test_sort_desc_puts_nulls_last(spark):
    table = spark.createDataFrame([(1, "b"), (None, "a"), (2, "c"), (1, "a")], "n int, t string")
    assert [tuple(r) for r in tx.sort_desc(table, "n", "t").collect()] == [(2, "c"), (1, "a"), (1, "b"), (None, "a")]
