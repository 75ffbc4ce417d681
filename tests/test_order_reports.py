"""Order reports at their boundaries, on made-up orders."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import orders as ords

SCHEMA = ("order_id string, customer_id string, region string, amount double, product string, "
          "order_ts timestamp_ntz, loaded_at timestamp_ntz")
T = dt.datetime(2024, 6, 1, 8, 0)
US = dt.timedelta(microseconds=1)
DAY = dt.timedelta(hours=24)


def df_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_late_and_early_boundaries(spark):
    rows = [
        ("O1", "C", "N", 1.0, "p", T, T + DAY),            # exactly a day: not late
        ("O2", "C", "N", 1.0, "p", T, T + DAY + US),       # just over: late
        ("O3", "C", "N", 1.0, "p", T, T - US),             # before the order: early
        ("O4", "C", "N", 1.0, "p", None, T),               # no order time: neither
        ("O5", "C", None, 1.0, "p", T, T + 3 * DAY),       # NULL region is a group
    ]
    got = {r.region: (r.row_count, r.late_rows, r.early_rows) for r in ords.late_order_report(df_of(spark, rows)).collect()}
    assert got == {"N": (4, 1, 1), None: (1, 1, 0)}


def test_top_customers_break_ties_by_customer_and_keep_ten(spark):
    rows = [(f"O{i}", f"C{i:02d}", "N", 5.0 if i < 12 else float(i), "p", T, T) for i in range(15)]
    got = [(r.rank, r.customer_id) for r in ords.top_customers_by_region(df_of(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "C14"), (2, "C13"), (3, "C12"), (4, "C00"), (5, "C01"), (6, "C02"), (7, "C03"),
                   (8, "C04"), (9, "C05"), (10, "C06")]


def test_repeat_share_and_multi_region(spark):
    rows = [("O1", "C1", "N", 1.0, "p", T, T), ("O2", "C1", "N", 1.0, "p", T, T), ("O3", "C2", "N", 1.0, "p", T, T),
            ("O4", "C2", "n", 1.0, "p", T, T)]
    share = {r.region: (r.customers, r.repeat_customers, r.repeat_share)
             for r in ords.repeat_customer_share(df_of(spark, rows)).collect()}
    assert share == {"N": (2, 1, 0.5), "n": (1, 0, 0.0)}
    multi = [(r.customer_id, r.region_count, list(r.regions))
             for r in ords.multi_region_customers(df_of(spark, rows)).collect()]
    assert multi == [("C2", 2, ["N", "n"])]


def test_conflicting_copies_count_rows_and_versions(spark):
    rows = [("O1", "C", "N", 1.0, "p", T, T), ("O1", "C", "N", 1.0, "p", T, T), ("O1", "C", "N", None, "p", T, T + US),
            ("O2", "C", "N", 1.0, "p", T, T), ("O2", "C", "N", 1.0, "p", T, T), (None, "C", "N", 1.0, "p", T, T),
            (None, "C", "N", 2.0, "p", T, T)]
    got = [(r.order_id, r.row_count, r.version_count, r.min_amount, r.max_amount)
           for r in ords.conflicting_order_copies(df_of(spark, rows)).collect()]
    assert got == [("O1", 3, 2, 1.0, 1.0)]
