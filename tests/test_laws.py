"""Laws of the cleaning and summary jobs on the tables with NULLs and repeated keys."""

from __future__ import annotations

from ledgerline import catalog
from ledgerline.plans import orders as ords
from tests.compare import same_multiset


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_twice_changes_nothing(spark, data_root):
    raw = catalog.table(spark, str(data_root / "odd"), "sales_orders")
    once = ords.clean_sales(raw)
    assert same_multiset(rows_of(ords.clean_sales(once)), rows_of(once))[0]


def test_summary_does_not_depend_on_partitioning(spark, data_root):
    raw = catalog.table(spark, str(data_root / "odd"), "sales_orders")
    base = rows_of(ords.sales_summary(raw))
    for n in (1, 7, 31):
        shuffled = raw.repartition(n)
        assert same_multiset(rows_of(ords.sales_summary(shuffled)), base)[0]


def test_summary_rows_come_largest_total_first(spark, data_root):
    totals = [r.total_amount for r in catalog.sales_summary(spark, str(data_root / "sf0.01")).collect()]
    assert totals == sorted(totals, reverse=True)


def test_region_counts_come_largest_first(spark, data_root):
    rows = [(r["count"], r.region) for r in catalog.region_order_counts(spark, str(data_root / "sf0.01")).collect()]
    assert [c for c, _ in rows] == sorted((c for c, _ in rows), reverse=True)
