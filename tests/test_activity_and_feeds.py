"""Bursts, subtotals, trailing days, change feed, alerts and merged profiles, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline import catalog
from ledgerline.plans import activity, ledger, retention
from ledgerline.plans import customers as cust
from ledgerline.plans import orders as ords
from ledgerline.streaming import incremental, jobs
from tests.test_customer_rules import SCHEMA as ACCOUNT_SCHEMA
from tests.test_customer_rules import account
from tests.test_incremental_streaming import made_up_orders
from tests.test_order_reports import SCHEMA as ORDER_SCHEMA

T = dt.datetime(2025, 1, 1)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def placed(spark, rows):
    """Orders given as (customer, time), or (customer, time, region, amount)."""
    full = [(f"O{n}", c, *(more or ("N", 1.0)), "p", t, T) for n, (c, t, *more) in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bursts_cross_midnight_and_outlast_a_day(spark):
    long = [("A", T + 30 * MINUTE * n) for n in range(100)]  # two days without a pause over 30 minutes
    night = [("B", T + 23 * HOUR + 50 * MINUTE), ("B", T + DAY), ("B", T + DAY + 31 * MINUTE)]
    twice = [("C", T), ("C", T), ("C", None), ("D", T)]
    got = rows_of(activity.customer_order_bursts(placed(spark, long + night + twice)))
    assert got == [("A", T, T + 99 * 30 * MINUTE, 100, 100.0), ("B", night[0][1], T + DAY, 2, 2.0), ("C", T, T, 2, 2.0)]


def test_bursts_match_a_plain_version(spark):
    rng = random.Random(1)
    rows = [(rng.choice("AB"), T + rng.randrange(6000) * MINUTE) for _ in range(400)]
    times, want = defaultdict(list), []
    for customer, at in sorted(rows):
        if times[customer] and at - times[customer][-1][-1] <= 30 * MINUTE:
            times[customer][-1].append(at)
        else:
            times[customer].append([at])
    for customer, bursts in times.items():
        want += [(customer, b[0], b[-1], len(b), float(len(b))) for b in bursts if len(b) > 1]
    assert rows_of(activity.customer_order_bursts(placed(spark, rows))) == sorted(want, key=str)


def test_orders_that_stand_alone_are_left_out_before_grouping(spark):
    alone = [("A", T + 12 * HOUR), ("A", T + 13 * HOUR), ("B", T + 31 * MINUTE), ("B", T + DAY - 31 * MINUTE)]
    near = [("A", T + 15 * HOUR), ("A", T + 15 * HOUR + 30 * MINUTE), ("C", T + 9 * HOUR), ("C", T + 9 * HOUR)]
    midnight = [("D", T + DAY - 15 * MINUTE), ("D", T + DAY + 15 * MINUTE)]
    got = activity.orders_near_others(placed(spark, alone + near + midnight), 30)
    assert rows_of(got.select("customer_id", "order_ts")) == sorted(near + midnight, key=str)
    # With pauses of up to two days, neighbours can be days apart.
    far = [("A", T + HOUR), ("A", T + 2 * DAY), ("B", T)]
    assert rows_of(activity.customer_order_bursts(placed(spark, far), 2 * 24 * 60)) == [("A", T + HOUR, T + 2 * DAY, 2, 2.0)]


def test_subtotals_tell_missing_values_from_totals(spark):
    got = activity.sales_report_with_subtotals(placed(spark, [("A", T, "N", 1.0), ("A", None, "N", 2.0), ("B", T, None, 9.0)]))
    months = {(r.order_month, r.all_months): tuple(r)[6:] for r in got.filter("region = 'N' AND product = 'p'").collect()}
    assert months == {(T.date(), False): (1, 1, 1.0), (None, False): (1, 1, 2.0), (None, True): (2, 1, 3.0)}
    assert rows_of(got.filter("all_products AND all_months AND NOT all_regions"))[0][6:] == (2, 1, 3.0)
    assert activity.sales_report_with_subtotals(placed(spark, [("B", T, None, 9.0)])).count() == 0


def test_trailing_days_match_exact_counts(spark, tmp_path):
    rng = random.Random(2)
    rows = [(f"C{rng.randrange(3000)}", T + rng.randrange(60) * DAY, rng.choice("NS"), 0.5) for _ in range(5000)]
    rows += [("", T + 200 * DAY, "N", 1.0), ("x", T + 206 * DAY, "N", 1.0), ("x", T + 207 * DAY, "N", float("nan")), ("x", None, "N", 1.0)]
    got = activity.trailing_region_activity(placed(spark, rows), str(tmp_path / "daily")).collect()
    dated = [(r, t.date(), c, a) for c, t, r, a in rows if t]
    assert {(r.region, r.day) for r in got} == {(r, d) for r, d, _, _ in dated} and len(got) == len({(r, d) for r, d, *_ in dated})
    for row in got:
        for days in (7, 28):
            own = [(c, a) for r, d, c, a in dated if r == row.region and dt.timedelta(0) <= row.day - d < days * DAY]
            exact = len({c for c, _ in own})
            assert row[f"orders_{days}d"] == len(own) and str(row[f"amount_{days}d"]) == str(sum(a for _, a in own))
            assert abs(row[f"customers_{days}d"] - exact) <= max(1, 0.05 * exact)
    # The summaries answer other ranges without the orders.
    daily = spark.read.parquet(str(tmp_path / "daily"))
    first, last = (T + 10 * DAY).date(), (T + 19 * DAY).date()
    for row in activity.region_activity_between(daily, first, last).collect():
        own = [c for r, d, c, _ in dated if r == row.region and first <= d <= last]
        assert row.orders == len(own) and abs(row.customers - len(set(own))) <= 0.05 * len(set(own))


def test_feeds_are_compared_order_by_order(spark, tmp_path):
    row = lambda n, region="N", amount=1.0, customer="C": (n, customer, region, amount, "p", T, T)
    landed = [row("same", region=None), row("cent", amount=1.004), row("cents", amount=1.0051), row("nan", amount=float("nan")),
              row("case", region="n"), row("both", customer="c", amount=3.0), row("parquet"), row("inf", amount=float("inf"))]
    csv = [("same", "C", "", "1.0", "p"), ("cent", "C", "N", "1", "p"), ("cents", "C", "N", "1", "p"), ("nan", "C", "N", "abc", "p"),
           ("case", "C", "N", "1", "p"), ("both", "C", "N", "n/a", "p"), ("csv", "C", "N", "2", "p"), ("inf", "C", "N", "inf", "p")]
    schema = "order_id string, customer_id string, region string, amount string, product string"
    got = ledger.order_feed_reconciliation(spark.createDataFrame(landed, ORDER_SCHEMA), spark.createDataFrame(csv, schema), str(tmp_path / "n"))
    found = {r.order_id: (r.finding, r.differing_columns, r.orders_amount, r.order_csv_amount) for r in got.collect()}
    off = found.pop("inf", None)
    assert off is None or off[1] == ["amount"]  # whether the text 'inf' is a number is the CSV reader's rule
    assert found == {
        "cents": ("different", ["amount"], 1.0051, 1.0), "case": ("different", ["region"], 1.0, 1.0),
        "both": ("different", ["customer_id", "amount"], 3.0, None), "parquet": ("only_orders", [], 1.0, None),
        "csv": ("only_order_csv", [], None, 2.0),
    }
    counts = {r.finding: r.orders for r in spark.read.parquet(str(tmp_path / "n")).collect()}
    assert counts["only_orders"] == counts["only_order_csv"] == 1 and sum(counts.values()) == 9


def test_change_feed_rebuilds_every_day(spark, tmp_path):
    rng = random.Random(3)
    orders = [(f"O{rng.randrange(12)}", rng.choice(["A", "B", None]), "N", float(rng.randrange(3)), "p", T, T + rng.randrange(140) * HOUR) for _ in range(90)]
    table = spark.createDataFrame(orders, ORDER_SCHEMA)
    days = [(T + n * DAY).date() for n in range(6)]
    one = rows_of(jobs.order_change_feed(table, str(tmp_path / "one"), days[-1:]))
    feed = jobs.order_change_feed(table, str(tmp_path / "daily"), days)
    assert rows_of(feed) == one
    assert rows_of(jobs.order_change_feed(table, str(tmp_path / "daily"), days)) == one  # finished days change nothing
    state = {}
    for day in days:
        changes = [r for r in feed.collect() if r.load_date == day]
        for r in changes:
            if r.change == "before":
                assert state.pop(r.order_id) == tuple(r)[2:]
        for r in changes:
            if r.change != "before":
                assert r.order_id not in state
                state[r.order_id] = tuple(r)[2:]
        assert sorted(state.values()) == rows_of(ords.clean_sales(table.filter(table.loaded_at < dt.datetime.combine(day + DAY, dt.time()))))


def test_change_feed_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    table, path = made_up_orders(spark), str(tmp_path / "feed")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            jobs.order_change_feed(table, path, days)
    assert incremental.read_parts(spark, path) is None
    assert rows_of(jobs.order_change_feed(table, path, days)) == rows_of(jobs.order_change_feed(table, str(tmp_path / "new"), days))


def test_alerts_do_not_depend_on_arrival(spark, tmp_path):
    changes = [account("A"), account("A"), account("A", hours=20), account("B")]
    orders = [("O1", "A", T + 23 * HOUR), ("O2", "A", T - MINUTE), ("O3", "A", T + 24 * HOUR), ("O4", "B", T), ("O4", "B", T), ("O5", " B", T), (None, "B", T), ("O6", "B", None)]
    landed = [(o, c, "N", float(n), "p", t, T) for n, (o, c, t) in enumerate(orders)]
    want = [("O1", "A", T + 23 * HOUR, T), ("O1", "A", T + 23 * HOUR, T + 20 * HOUR), ("O3", "A", T + 24 * HOUR, T + 20 * HOUR), ("O4", "B", T, T)]
    paths = {n: str(tmp_path / n) for n in ("orders", "accounts", "alerts", "progress")}
    tables = {"orders": spark.createDataFrame(landed, ORDER_SCHEMA), "accounts": spark.createDataFrame(changes, ACCOUNT_SCHEMA)}
    seen = []
    # The second half of the orders comes first, then all changes, then the other orders; each time the query restarts.
    for name, part in (("orders", landed[4:]), ("accounts", changes), ("orders", landed[:4])):
        spark.createDataFrame(part, tables[name].schema).write.mode("append").parquet(paths[name])
        tables["accounts"].limit(0).write.mode("append").parquet(paths["accounts"])
        streams = [spark.readStream.schema(tables[n].schema).parquet(paths[n]) for n in ("orders", "accounts")]
        jobs.run_to_end(spark, jobs.stream_orders_after_account_change(*streams, paths["alerts"], paths["progress"]))
        seen.append(spark.read.schema("order_id string").parquet(paths["alerts"]).count())
    assert rows_of(spark.read.parquet(paths["alerts"])) == sorted(want, key=str)
    assert seen == [0, 1, 4]


def test_alerts_read_tables_of_many_files(spark, tmp_path):
    orders = placed(spark, [("A", T), ("B", T + HOUR), ("C", T - HOUR)])
    orders.repartition(3).write.parquet(str(tmp_path / "sales_orders.parquet"))
    changes = spark.createDataFrame([account("A"), account("B"), account("C")], ACCOUNT_SCHEMA)
    changes.repartition(3).write.partitionBy("customer_id").parquet(str(tmp_path / "customer_accounts.parquet"))
    got = catalog.streaming_orders_after_account_change(spark, str(tmp_path))
    assert rows_of(got) == [("O0", "A", T, T), ("O1", "B", T + HOUR, T)]


def test_profiles_of_one_person_are_merged(spark, tmp_path):
    home = ("1 St", None, None, None, "PT")
    rows = [
        account("C1", email="x@m.io", phone="", points=600, hours=1, address=home, reg=""),
        account("C2", email="X@M.IO", phone="55", points=500, hours=3, reg=None),
        account("C3", email=None, phone="55", points=None, hours=3, reg="2024-02-02", address=(None, "Rome", None, None, None)),
        account("C4", email="own@m.io", points=None),
    ]
    got = cust.merged_customer_profiles(spark.createDataFrame(rows, ACCOUNT_SCHEMA), str(tmp_path / "p"), str(tmp_path / "m"))
    assert rows_of(got) == [
        ("C1", 3, "Ann", "Lee", "X@M.IO", "55", (None, "Rome", None, None, None), 1100, "Premium", "2024-02-02"),
        ("C4", 1, "Ann", "Lee", "own@m.io", None, None, None, None, "2024-01-31"),
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "m"))) == [("C1", "C1"), ("C2", "C1"), ("C3", "C1"), ("C4", "C4")]


def test_orders_keep_the_segment_of_their_time(spark, tmp_path):
    accounts = [account("A", points=100), account("A", points=200, hours=1), account("A", points=1000, hours=2), account("A", points=None, hours=3)]
    orders = [("A", T + n * HOUR - MINUTE) for n in range(5)] + [("A", T + 2 * HOUR), ("A", None), ("B", T)]
    got = cust.sales_by_segment_at_order(placed(spark, orders), spark.createDataFrame(accounts, ACCOUNT_SCHEMA), str(tmp_path / "o"))
    assert rows_of(got) == [("Basic", 2, 1, 2.0), ("Premium", 2, 1, 2.0), ("Unknown", 4, 2, 4.0)]
    assert spark.read.parquet(str(tmp_path / "o")).count() == len(orders)


def test_return_scores_beat_the_last_two_periods(spark, data_root):
    orders = spark.read.parquet(str(data_root / "sf0.01" / "sales_orders.parquet"))
    scores = {r.customer_id: r for r in retention.customer_return_scores(orders).collect()}
    active = defaultdict(set)
    dated = ords.clean_sales(orders).filter("order_ts IS NOT NULL").select("customer_id", "order_ts").collect()
    last = max(r.order_ts for r in dated).date()
    for r in dated:
        active[r.customer_id].add((last - r.order_ts.date()).days // 28)
    assert scores.keys() == active.keys() and all(0 <= r.return_probability <= 1 for r in scores.values())
    share = lambda own: sum(1 in p for p in own) / len(own) if own else 0
    known = [p for p in active.values() if max(p) > 1]
    often, seldom = share([p for p in known if 2 in p]), share([p for p in known if 2 not in p])
    ours, rule = [], []
    for customer, periods in active.items():
        r = scores[customer]
        if max(periods) == 0:
            assert r.test_probability is None and r.returned is None
            continue
        assert r.returned == (0 in periods)
        ours.append((r.test_probability - r.returned) ** 2)
        rule.append(((often if 1 in periods else seldom) - r.returned) ** 2)
    assert sum(ours) < sum(rule)


def test_empty_tables(spark, tmp_path):
    none, accounts = placed(spark, []), spark.createDataFrame([], ACCOUNT_SCHEMA)
    for found in (activity.customer_order_bursts(none), activity.trailing_region_activity(none, str(tmp_path / "a")),
                  retention.customer_return_scores(none), jobs.order_change_feed(none, str(tmp_path / "b"), []),
                  cust.merged_customer_profiles(accounts, str(tmp_path / "c"), str(tmp_path / "d")),
                  cust.sales_by_segment_at_order(none, accounts, str(tmp_path / "e"))):
        assert found.count() == 0
