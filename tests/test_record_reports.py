"""Record reports at their thresholds, on made-up records and catalog rows."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import records as recs

RECORD_SCHEMA = ("order_id string, customer_id string, product_id string, product_name string, category string, "
                 "quantity int, unit_price double, total_amount double, transaction_date timestamp_ntz, "
                 "region string, sales_person string")
CATALOG_SCHEMA = "product_id string, product_name string, category string, unit_price double, listed_on date"
T = dt.datetime(2024, 5, 5, 5, 5, 5)


def record(order, product, qty, price, total, category="Home", region="North", person="Ann"):
    return (order, "C1", product, "Desk", category, qty, price, total, T, region, person)


def test_amount_mismatch_tolerance(spark):
    rows = [record("O1", "P1", 2, 1.5, 3.0), record("O2", "P1", 2, 1.5, 3.004),
            record("O3", "P1", 2, 1.5, 3.0051), record("O4", "P1", -1, 2.0, 2.0)]
    got = sorted((r.order_id, r.expected_total)
                 for r in recs.record_amount_mismatches(spark.createDataFrame(rows, RECORD_SCHEMA)).collect())
    assert got == [("O3", 3.0), ("O4", -2.0)]


def test_catalog_checks(spark):
    records = spark.createDataFrame(
        [record("O1", "P1", 1, 10.0, 10.0), record("O2", "P1", 3, 10.004, 30.0), record("O3", "P1", 1, 10.01, 10.0),
         record("O4", "P9", 2, 1.0, 2.0), record("O5", "P9", 5, 1.0, 5.0), record("O6", "p1", 1, 1.0, 1.0),
         record("O7", "P2", 1, 1.0, 1.0)],
        RECORD_SCHEMA,
    )
    catalog = spark.createDataFrame(
        [("P1", "Desk", "Home", 10.0, dt.date(2024, 1, 1)), ("P2", "Lamp", None, None, dt.date(2024, 1, 1)),
         ("P3", "Unsold", "Home", 1.0, dt.date(2024, 1, 1))],
        CATALOG_SCHEMA,
    )
    unknown = {r.product_id: (r.line_count, r.quantity_sum)
               for r in recs.unknown_product_lines(records, catalog).collect()}
    assert unknown == {"P9": (2, 7), "p1": (1, 1)}
    deviation = [(r.product_id, r.catalog_price, r.line_count, r.deviating_lines)
                 for r in recs.catalog_price_deviation(records, catalog).collect()]
    assert deviation == [("P1", 10.0, 3, 1)]


def test_sales_person_and_category_region_totals(spark):
    records = spark.createDataFrame(
        [record("O1", "P1", 1, 1.0, 1.0), record("O1", "P2", 2, 1.0, 2.0, category="home"),
         record("O2", "P1", 3, 1.0, 3.0, region=" North", person="ann")],
        RECORD_SCHEMA,
    )
    people = {r.sales_person: (r.line_count, r.order_count, r.amount_sum)
              for r in recs.sales_person_totals(records).collect()}
    assert people == {"Ann": (2, 1, 3.0), "ann": (1, 1, 3.0)}
    cells = {(r.category, r.region): (r.line_count, r.quantity_sum)
             for r in recs.category_region_sales(records).collect()}
    assert cells == {("Home", "North"): (1, 1), ("home", "North"): (1, 2), ("Home", " North"): (1, 3)}
