"""Region folders, agreed region names and the consolidated ledger, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.plans import ledger
from tests.compare import same_multiset
from tests.test_incremental_streaming import made_up_orders, rows_of


def test_ledger_holds_all_feeds_and_their_counts(spark, tmp_path):
    csv = spark.createDataFrame([("O1", "C1", "North", " 2.5 ", "p"), ("O2", "C1", None, "abc", "q"),
                                 ("O3", None, "East", "1", "q")],
                                "order_id string, customer_id string, region string, amount string, product string")
    line = "O1,C1,PROD-00001,pen,office,2,1.5,3.0,2024-05-06 07:08:09,West,Kim"
    lines = spark.createDataFrame([("f", 1, line), ("g", 1, line), ("g", 2, "junk")],
                                  "source_file string, line_no long, value string")
    orders = made_up_orders(spark).filter("order_id = 'O1'")
    got = rows_of(ledger.consolidated_sales_ledger(orders, csv, lines, str(tmp_path / "l"), str(tmp_path / "c")))
    want = [("orders", "O1", "C1", "North", "p", 12.0, dt.datetime(2024, 1, 1)),
            ("order_csv", "O1", "C1", "North", "p", 2.5, None),
            ("order_csv", "O2", "C1", None, "q", None, None),
            ("records", "O1", "C1", "West", "pen", 3.0, dt.datetime(2024, 5, 6, 7, 8, 9))]
    ok, a, b = same_multiset(got, want)
    assert ok, (a, b)
    counts = spark.read.parquet(str(tmp_path / "c")).select("feed", "rows_read", "rows_kept")
    assert sorted(rows_of(counts)) == [("order_csv", 3, 2), ("orders", 3, 1), ("records", 3, 1)]
