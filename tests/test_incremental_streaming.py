"""Run-by-run merges and streaming jobs agree with the one-pass batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.plans import customers as cust
from ledgerline.plans import orders as ords
from ledgerline.plans import records as recs
from ledgerline.streaming import incremental, jobs
from ledgerline.streaming.incremental import run_boundaries
from tests.compare import same_multiset

ORDER_SCHEMA = ("order_id string, customer_id string, region string, amount double, product string, "
                "order_ts timestamp_ntz, loaded_at timestamp_ntz")


def made_up_orders(spark):
    t = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)
    rows = [
        ("O1", "C1", "North", 10.0, "p", t, t + h),
        ("O1", "C1", "North", 12.0, "p", t, t + 5 * h),      # correction arrives later
        ("O1", "C1", "North", 12.0, "p", t, t + 5 * h),      # exact repeat
        ("O2", "C2", "South", 5.0, "p", t, t + 2 * h),
        ("O2", "C2", "South", 3.0, "p", t, t + 2 * h),       # same arrival, smaller amount wins
        ("O3", None, "East", 1.0, "p", t, t + 3 * h),        # no customer: dropped
        ("O4", "C1", None, 7.0, "p", None, t + 3 * h),
        ("O5", " C1", "north", -4.0, "q", t, t + 6 * h),
        (None, "C9", "West", 1.0, "p", t, t + 4 * h),        # no order id: dropped
        ("O6", "C6", "West", None, "p", t, t + 4 * h),       # no amount: dropped
        ("O6", "C6", "West", 2.0, "p", t, t + 1 * h),
    ]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_load_equals_clean_sales_for_any_split(spark, tmp_path):
    orders = made_up_orders(spark)
    want = rows_of(ords.clean_sales(orders))
    t = dt.datetime(2024, 1, 1)
    for name, cuts in [("one", [t + dt.timedelta(hours=9)]),
                       ("hourly", [t + dt.timedelta(hours=i) for i in range(1, 8)])]:
        out = jobs.incremental_sales_load(orders, str(tmp_path / name), cuts)
        ok, a, b = same_multiset(rows_of(out), want)
        assert ok, (name, a, b)


def test_incremental_load_resumes_and_reruns_idempotently(spark, tmp_path):
    orders = made_up_orders(spark)
    t = dt.datetime(2024, 1, 1)
    cuts = [t + dt.timedelta(hours=i) for i in range(1, 8)]
    table = str(tmp_path / "t")
    # A stop after three runs, then a restart with the full list of runs.
    jobs.incremental_sales_load(orders, table, cuts[:3])
    out = jobs.incremental_sales_load(orders, table, cuts)
    want = rows_of(ords.clean_sales(orders))
    assert same_multiset(rows_of(out), want)[0]
    # Rerunning finished runs changes nothing.
    again = jobs.incremental_sales_load(orders, table, cuts)
    assert same_multiset(rows_of(again), want)[0]


def test_profile_upsert_equals_profiles(spark, data_root, tmp_path):
    accounts = spark.read.parquet(str(data_root / "odd" / "customer_accounts.parquet"))
    cuts = run_boundaries(accounts, "updated_at", 3)
    out = jobs.customer_profile_upsert(accounts, str(tmp_path / "p"), cuts)
    want = cust.customer_profiles(accounts)
    assert same_multiset(rows_of(out), rows_of(want))[0]


def _split_into_files(df, folder, column, pieces):
    """Write ``df`` as several Parquet files, one per slice of ``column`` (arrival batches)."""
    cuts = run_boundaries(df, column, pieces)
    lo = None
    for i, hi in enumerate(cuts):
        part = df.filter(F.col(column) <= F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
        if lo is not None:
            part = part.filter(F.col(column) > F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch_{i:03d}"))
        lo = hi


def test_streaming_summary_restates_corrections_and_restarts(spark, data_root, tmp_path):
    orders = spark.read.parquet(str(data_root / "odd" / "sales_orders.parquet"))
    landing = str(tmp_path / "landing")
    _split_into_files(orders, landing, "loaded_at", 4)
    batches = sorted(os.listdir(landing))
    stream_dir = tmp_path / "stream"
    stream_dir.mkdir()
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def run():
        src = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(str(stream_dir))
        jobs.run_to_end(spark, jobs.stream_sales_summary(src, state, ckpt))

    # Files arrive in two waves with a stop in between.
    for b in batches[:2]:
        os.symlink(os.path.join(landing, b, [f for f in os.listdir(os.path.join(landing, b)) if f.endswith(".parquet")][0]),
                   stream_dir / f"{b}.parquet")
    run()
    for b in batches[2:]:
        os.symlink(os.path.join(landing, b, [f for f in os.listdir(os.path.join(landing, b)) if f.endswith(".parquet")][0]),
                   stream_dir / f"{b}.parquet")
    run()
    got = rows_of(jobs.read_sales_summary(spark, state))
    want = rows_of(ords.sales_summary(orders))
    ok, a, b = same_multiset(got, want)
    assert ok, (a, b)


def test_streaming_summary_reads_a_table_of_many_files(spark, tmp_path):
    orders = made_up_orders(spark)
    orders.repartition(3).write.parquet(str(tmp_path / "sales_orders.parquet"))
    got = rows_of(catalog.streaming_sales_summary(spark, str(tmp_path)))
    ok, a, b = same_multiset(got, rows_of(ords.sales_summary(orders)))
    assert ok, (a, b)


def test_streaming_record_parse_loads_each_text_once(spark, data_root, tmp_path):
    lines = spark.read.parquet(str(data_root / "odd" / "record_lines.parquet"))
    stream_dir = tmp_path / "lines"
    # Two arrivals: the first half of the files, then all of them again plus the rest.
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    first = lines.filter(F.col("source_file").isin(files[: len(files) // 2]))
    first.coalesce(1).write.parquet(str(stream_dir / "a"))
    records, quarantine, ckpt = str(tmp_path / "r"), str(tmp_path / "q"), str(tmp_path / "c")

    def run():
        src = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true").parquet(str(stream_dir))
        jobs.run_to_end(spark, *jobs.stream_record_parse(src, records, quarantine, ckpt))

    run()
    lines.coalesce(1).write.parquet(str(stream_dir / "b"))
    run()
    got = rows_of(spark.read.parquet(records))
    want = rows_of(recs.loaded_sales_records(lines))
    ok, a, b = same_multiset(got, want)
    assert ok, (a[:3], b[:3])


def test_streaming_record_parse_reads_a_table_of_many_files(spark, tmp_path):
    text = "O{},C1,PROD-00001,Desk,Office,2,1.50,3.00,2024-01-15 10:20:30,North,Ann"
    values = [text.format(n % 7) for n in range(9)] + ["not a record"]      # two texts come twice
    lines = spark.createDataFrame([(f"f{n % 3}", n, v) for n, v in enumerate(values)],
                                  "source_file string, line_no long, value string")
    lines.repartition(3).write.parquet(str(tmp_path / "record_lines.parquet"))
    got = catalog.streaming_record_parse(spark, str(tmp_path))
    assert sorted(r.order_id for r in got.collect()) == [f"O{n}" for n in range(7)]


def test_hourly_watermark_drops_rows_for_closed_hours(spark, tmp_path):
    t = dt.datetime(2024, 1, 1, 10, 0)
    m = dt.timedelta(minutes=1)
    first = [("O1", "C", "North", 1.0, "p", t + 5 * m, t), ("O2", "C", "North", 2.0, "p", t + 200 * m, t)]
    late = [("O3", "C", "North", 4.0, "p", t + 10 * m, t),      # hour 10 already closed: dropped
            ("O4", "C", "North", 8.0, "p", t + 400 * m, t)]     # advances the watermark
    src_dir = tmp_path / "src"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = spark.readStream.schema(ORDER_SCHEMA).option("recursiveFileLookup", "true").parquet(str(src_dir))
        q = (jobs.hourly_region_sales(stream, "1 hour").writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).outputMode("append").trigger(availableNow=True).start())
        jobs.run_to_end(spark, q)

    spark.createDataFrame(first, ORDER_SCHEMA).coalesce(1).write.parquet(str(src_dir / "1"))
    run()
    spark.createDataFrame(late, ORDER_SCHEMA).coalesce(1).write.parquet(str(src_dir / "2"))
    run()
    got = sorted((r.hour_start, r.orders, r.total_amount) for r in spark.read.parquet(out).collect())
    # Hour 10 closed in the first run: the late O3 neither changes it nor reopens it; hour 16 is still open.
    assert got == [(dt.datetime(2024, 1, 1, 10), 1, 1.0), (dt.datetime(2024, 1, 1, 13), 1, 2.0)]


def test_summary_state_survives_replays_and_moves_between_customers(spark, tmp_path):
    orders = made_up_orders(spark)
    t = dt.datetime(2024, 1, 1)
    moved = spark.createDataFrame(
        [("O2", "C9", "South", 3.0, "p", t, t + dt.timedelta(hours=9)),      # order moves to another customer
         ("O6", "C6", "West", float("nan"), "p", t, t + dt.timedelta(hours=8)),
         ("O6", "C6", "West", 1.0, "p", t, t + dt.timedelta(hours=10))],     # NaN replaced later
        ORDER_SCHEMA,
    )
    root = str(tmp_path / "state")
    for batch, batch_id in [(orders, 0), (orders, 0), (moved.limit(2), 1), (moved, 2), (moved, 2), (moved, 3)]:
        jobs.update_sales_summary(batch, root, batch_id)            # batches 0 and 2 are replayed
    got = rows_of(jobs.read_sales_summary(spark, root))
    want = rows_of(ords.sales_summary(orders.unionByName(moved)))
    ok, a, b = same_multiset(got, want)
    assert ok, (a, b)


@pytest.mark.parametrize("stop_at", [0, 1, 2, 3])
def test_summary_is_right_after_a_stop_at_any_write(spark, tmp_path, monkeypatch, stop_at):
    """The second batch stops before one of its four writes, then runs again."""
    orders = made_up_orders(spark)
    early = F.col("loaded_at") <= F.lit("2024-01-01 03:00:00").cast("timestamp_ntz")
    root = str(tmp_path / "state")
    jobs.update_sales_summary(orders.filter(early), root, 0)
    before = rows_of(jobs.read_sales_summary(spark, root))
    writes = []

    def stopping(write):
        def run(*args):
            if len(writes) == stop_at:
                raise RuntimeError("stopped")
            writes.append(write)
            return write(*args)
        return run

    with monkeypatch.context() as m:
        for module in (incremental, jobs):
            for name in ("write_part", "publish"):
                m.setattr(module, name, stopping(getattr(incremental, name)) if module is incremental
                          else stopping(getattr(jobs, name)))
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.update_sales_summary(orders.filter(~early), root, 1)
    assert rows_of(jobs.read_sales_summary(spark, root)) == before
    jobs.update_sales_summary(orders.filter(~early), root, 1)
    ok, a, b = same_multiset(rows_of(jobs.read_sales_summary(spark, root)), rows_of(ords.sales_summary(orders)))
    assert ok, (a, b)


def test_a_run_stopped_within_its_files_loses_nothing(spark, tmp_path):
    """Half of a run's files are written when it stops: readers see the old rows, and the rerun all."""
    orders = made_up_orders(spark)
    table = str(tmp_path / "t")
    t = dt.datetime(2024, 1, 1)
    first = rows_of(jobs.incremental_sales_load(orders, table, [t + dt.timedelta(hours=3)]))
    orders.limit(3).write.parquet(f"{table}/parts/unfinished")
    assert rows_of(jobs.incremental_sales_load(orders, table, [])) == first
    out = jobs.incremental_sales_load(orders, table, [t + dt.timedelta(hours=9)])
    assert same_multiset(rows_of(out), rows_of(ords.clean_sales(orders)))[0]


def test_parts_are_merged_and_a_small_run_writes_only_its_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_PARTS", 3)
    table = str(tmp_path / "t")
    for run in range(10):
        rows = spark.createDataFrame([(1, run), (10 + run, run)], "id int, version int")
        incremental.merge_run(rows, table, "id", [("version", "desc")], f"{run:03d}")
    parts = incremental.latest_version(spark, table).parts
    assert [p.size_class for p in parts] == [2, 0]                  # nine runs merged twice, then one more
    assert spark.read.parquet(parts[-1].path).count() == 2
    best = incremental.dedup_by(incremental.read_parts(spark, table), ["id"], [("version", "desc")])
    assert sorted(rows_of(best)) == [(1, 9)] + [(10 + run, run) for run in range(10)]


def test_hours_do_not_depend_on_the_session_time_zone(spark, tmp_path):
    """02:30 on 10 March 2024 does not exist in New York, but is an order time like any other."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    t = dt.datetime(2024, 3, 10, 2, 30)
    rows = [("O1", "C", "North", 1.0, "p", t, t), ("O2", "C", "North", 2.0, "p", t + dt.timedelta(hours=9), t)]
    spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(str(tmp_path / "src"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        stream = spark.readStream.schema(ORDER_SCHEMA).parquet(str(tmp_path / "src"))
        jobs.run_to_end(spark, jobs.load_hourly_region_sales(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")))
        got = rows_of(spark.read.parquet(str(tmp_path / "out")).select("hour_start", "hour_end", "orders"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 3), 1)]
