"""Generic record reports: exact status text, NULL groups, repeats, on made-up records."""

from __future__ import annotations

from ledgerline.plans import tracked

SCHEMA = "id long, name string, category string, status string, value double"
ROWS = [
    (1, "a", "general", "active", 1.0), (1, "a", "general", "active", 1.0), (2, "b", "Billing", "Active", 2.0),
    (3, "c", "billing", " active", None), (4, "d", None, None, 4.0), (5, "e", None, "ACTIVE", None),
    (6, "f", "empty", "active", None),
]


def test_active_means_exactly_active(spark):
    got = sorted(tuple(r) for r in tracked.active_records(spark.createDataFrame(ROWS, SCHEMA)).collect())
    assert got == [(1, "a", 1.0), (1, "a", 1.0), (6, "f", None)]


def test_category_totals_keep_case_and_null_groups(spark):
    got = {r.category: r.total for r in tracked.category_totals(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {"general": 2.0, "Billing": 2.0, "billing": None, None: 4.0, "empty": None}


def test_status_counts_rows_and_distinct_ids(spark):
    got = {r.status: (r.row_count, r.distinct_ids)
           for r in tracked.status_counts(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {"active": (3, 2), "Active": (1, 1), " active": (1, 1), None: (1, 1), "ACTIVE": (1, 1)}
