"""The cleaning and summary rules, one case each, on made-up orders."""

from __future__ import annotations

import datetime as dt
import math

from ledgerline.plans import orders as ords

SCHEMA = ("order_id string, customer_id string, region string, amount double, product string, "
          "order_ts timestamp_ntz, loaded_at timestamp_ntz")
T = dt.datetime(2024, 3, 1, 12, 0)


def at(hours: int) -> dt.datetime:
    return T + dt.timedelta(hours=hours)


def clean(spark, rows):
    return {r.order_id: r for r in ords.clean_sales(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_later_copy_without_amount_is_not_a_candidate(spark):
    got = clean(spark, [("O1", "C1", "North", 10.0, "p", T, at(1)), ("O1", "C1", "North", None, "p", T, at(5))])
    assert got["O1"].amount == 10.0


def test_latest_arrival_wins_then_smallest_amount(spark):
    got = clean(spark, [
        ("O1", "C1", "North", 10.0, "p", T, at(1)), ("O1", "C1", "North", 30.0, "p", T, at(2)),
        ("O2", "C2", "South", 20.0, "p", T, at(3)), ("O2", "C2", "South", 10.0, "p", T, at(3)),
    ])
    assert got["O1"].amount == 30.0
    assert got["O2"].amount == 10.0


def test_nan_and_empty_texts_are_kept(spark):
    got = clean(spark, [("O1", "", "", float("nan"), "", None, at(1))])
    assert got["O1"].customer_id == "" and got["O1"].region == "" and math.isnan(got["O1"].amount)


def test_ties_after_amount_go_to_smallest_customer_region_product_nulls_last(spark):
    got = clean(spark, [
        ("O1", "C2", "North", 5.0, "p", T, at(1)), ("O1", "C1", None, 5.0, "p", T, at(1)),
        ("O1", "C1", "East", 5.0, "q", T, at(1)), ("O1", "C1", "East", 5.0, None, T, at(1)),
    ])
    assert (got["O1"].customer_id, got["O1"].region, got["O1"].product) == ("C1", "East", "q")


def test_summary_drops_null_region_and_counts_customer_in_each_region(spark):
    rows = [
        ("O1", "C1", "North", 10.0, "p", T, at(1)), ("O2", "C1", "South", 5.0, "p", T, at(1)),
        ("O3", "C2", None, 7.0, "p", T, at(1)), ("O4", "C3", "North", -2.0, "p", T, at(1)),
        ("O5", "C4", "north", 0.0, "p", T, at(1)),
    ]
    got = [(r.region, r.total_amount, r.customer_count)
           for r in ords.sales_summary(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("North", 8.0, 2), ("South", 5.0, 1), ("north", 0.0, 1)]


def test_summary_total_is_nan_when_an_amount_is_nan(spark):
    rows = [("O1", "C1", "North", float("nan"), "p", T, at(1)), ("O2", "C2", "North", 1.0, "p", T, at(1))]
    (row,) = ords.sales_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert math.isnan(row.total_amount) and row.customer_count == 2
