"""Incremental and streaming versions of the order and record jobs.

* :func:`incremental_sales_load` upserts landed orders into a cleaned orders
  table run by run (runs cut at ``loaded_at`` values).
* :func:`customer_profile_upsert` does the same for customer account versions
  (runs cut at ``updated_at`` values) and serves nested profiles.
* :func:`stream_sales_summary` keeps the regional summary current from a
  stream of orders; a later copy of an order restates the totals.
* :func:`order_change_feed` publishes what each day's load changed in the
  cleaned orders table.
* :func:`stream_orders_after_account_change` reports orders placed soon after
  a change of the customer's account, while both stream in.
* :func:`stream_record_parse` loads record lines as files arrive, each
  distinct line text once, and quarantines bad lines.
* :func:`hourly_region_sales` is a windowed streaming aggregate with a
  watermark: each hour closes after a lateness allowance and later rows are
  dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.parsing import RECORD_FIELDS
from ledgerline.operators import transforms as tx
from ledgerline.plans import customers as cust
from ledgerline.plans import orders as ords
from ledgerline.plans import records as recs
from ledgerline.streaming.incremental import incremental_merge, latest_version, merge_run, publish, read_parts, write_part

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _loadable(orders: DataFrame) -> DataFrame:
    return tx.drop_nulls(orders.select(*ords.ORDER_COLUMNS), "order_id", "customer_id", "amount")


def incremental_sales_load(orders: DataFrame, table_path: str, boundaries: Sequence[dt.datetime]) -> DataFrame:
    """Upsert orders into a cleaned orders table in runs cut at ``loaded_at`` boundaries.

    After all runs the table equals ``clean_sales`` over all the orders.
    """
    return incremental_merge(_loadable(orders), "loaded_at", table_path, "order_id", ords.SURVIVOR_ORDER, boundaries)


def customer_profile_upsert(accounts: DataFrame, table_path: str, boundaries: Sequence[dt.datetime]) -> DataFrame:
    """Merge account versions run by run (cut at ``updated_at``); return the nested profiles.

    The table stores flat account rows; a newer version of a customer replaces
    the older one and an older or equal one changes nothing.
    """
    versions = accounts.select(*cust.ACCOUNT_COLUMNS)
    order = [("updated_at", "desc")]
    return cust.to_profiles(incremental_merge(versions, "updated_at", table_path, "customer_id", order, boundaries))


def _daily_changes(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """Changes that days of ``rows`` make to the cleaned orders; ``known`` holds earlier changes."""
    day = F.to_date("loaded_at")
    daily = tx.keep_first(rows.withColumn("load_date", day), ["order_id", "load_date"], ords.SURVIVOR_ORDER)
    states = daily.withColumn("new", F.lit(True))
    if known is not None:
        touched = known.filter("change <> 'before'").join(rows.select("order_id").distinct(), "order_id", "left_semi")
        latest = tx.keep_first(touched, ["order_id"], [("load_date", "desc")]).drop("change")
        states = states.unionByName(latest.withColumn("new", F.lit(False)))
    row = F.struct(*ords.ORDER_COLUMNS)
    by_day = Window.partitionBy("order_id").orderBy("load_date")
    steps = states.select("load_date", "new", row.alias("after"), F.lag(row).over(by_day).alias("before"))
    changes = F.when(
        F.col("before").isNull(), F.array(F.struct(F.lit("insert").alias("change"), F.col("after").alias("row")))
    ).otherwise(F.array(*[F.struct(F.lit(c).alias("change"), F.col(c).alias("row")) for c in ("before", "after")]))
    changed = steps.filter(F.col("new") & ~F.col("after").eqNullSafe(F.col("before")))
    return changed.select("load_date", F.inline(changes)).select("load_date", "change", "row.*")


def order_change_feed(orders: DataFrame, feed_path: str, upto_days: Sequence[dt.date]) -> DataFrame:
    """Publish every change from one day's cleaned orders table to the next; return the feed.

    Each run takes the days after the last published one up to its own, so a
    job that missed days catches up in one run.  The new changes are written
    as one part and published in one step: a run that stopped before is done
    again, and a finished one changes nothing.  The order rows of a run are
    compared with the latest state in the feed itself.
    """
    spark = orders.sparkSession
    loadable = _loadable(orders)
    for upto in upto_days:
        last = latest_version(spark, feed_path)
        if last and upto.isoformat() <= last.position:
            continue
        run = loadable.filter(F.to_date("loaded_at") <= F.lit(upto))
        if last:
            run = run.filter(F.to_date("loaded_at") > F.lit(last.position).cast("date"))
        changes = _daily_changes(run, read_parts(spark, feed_path))
        parts = [(p.size_class, p.path) for p in last.parts] if last else []
        publish(spark, feed_path, upto.isoformat(), [*parts, (0, write_part(changes, feed_path))])
    feed = read_parts(spark, feed_path)
    return _daily_changes(loadable.limit(0), None) if feed is None else feed


ORDER_CHANGE_FEED_SQL = """
WITH d AS (
  SELECT *, CAST(loaded_at AS DATE) AS load_date, row_number() OVER (
           PARTITION BY order_id, CAST(loaded_at AS DATE) ORDER BY loaded_at DESC, amount ASC NULLS LAST,
           customer_id ASC NULLS LAST, region ASC NULLS LAST, product ASC NULLS LAST, order_ts ASC NULLS LAST) AS rn
  FROM sales_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL),
s AS (
  SELECT *, lead(load_date) OVER w AS next_date, lag(load_date) OVER w AS earlier_date
  FROM d WHERE rn = 1 WINDOW w AS (PARTITION BY order_id ORDER BY load_date))
SELECT load_date, CASE WHEN earlier_date IS NULL THEN 'insert' ELSE 'after' END AS change,
       order_id, customer_id, region, amount, product, order_ts, loaded_at FROM s
UNION ALL
SELECT next_date, 'before', order_id, customer_id, region, amount, product, order_ts, loaded_at
FROM s WHERE next_date IS NOT NULL
"""


def orders_after_account_change(orders_stream: DataFrame, accounts_stream: DataFrame) -> DataFrame:
    """Orders placed less than 24 hours after the customer's account was created or changed, as a stream.

    Streams are joined per customer and day, so that a customer with very many
    orders is spread over tasks; a change counts for its own day and the next.
    Rows may arrive in any order and however late, so nothing is ever dropped
    from the state.  A match is reported once.
    """
    day = F.to_date("changed_at")
    changes = accounts_stream.select("customer_id", F.col("updated_at").alias("changed_at")).withColumn(
        "day", F.explode(F.array(day, F.date_add(day, 1)))
    )
    orders = orders_stream.select("order_id", "customer_id", "order_ts", F.to_date("order_ts").alias("day")).filter(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()
    )
    since = F.col("order_ts") - F.col("changed_at")
    soon = (since >= F.expr("INTERVAL '0' HOUR")) & (since < F.expr("INTERVAL '24' HOUR"))
    found = orders.join(changes, ["customer_id", "day"]).filter(soon)
    return found.select("order_id", "customer_id", "order_ts", "changed_at").dropDuplicates()


ORDERS_AFTER_ACCOUNT_CHANGE_SQL = """
SELECT DISTINCT order_id, customer_id, order_ts, updated_at AS changed_at
FROM sales_orders JOIN customer_accounts USING (customer_id)
WHERE order_id IS NOT NULL AND order_ts >= updated_at AND order_ts < updated_at + INTERVAL 24 HOUR
"""


def stream_orders_after_account_change(
    orders_stream: DataFrame, accounts_stream: DataFrame, alerts_path: str, checkpoint_path: str
):
    """Start a query appending :func:`orders_after_account_change` to a Parquet table.

    The state of both streams grows with them and is kept in RocksDB, on disk.
    State format 3 has one store per partition of the join instead of four,
    each of which takes some 5 MB however few its rows.  State is saved
    together with the sources' progress, so a restart goes on without lost or
    repeated alerts.
    """
    conf = orders_stream.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    conf.set("spark.sql.streaming.join.stateFormatVersion", "3")
    return (
        orders_after_account_change(orders_stream, accounts_stream)
        .writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def update_sales_summary(batch: DataFrame, state_root: str, batch_id: int) -> None:
    """Add a batch of landed orders to the kept orders and publish the summary over all of them.

    A batch writes its own orders and the summary.  It reads the five or so
    columns of the kept orders that the summary needs: a correction can take
    a customer out of a region, which only the other orders can tell.
    Repeating a batch under its ``batch_id`` changes nothing.
    """
    spark = batch.sparkSession
    position = f"{batch_id:019d}"
    merge_run(_loadable(batch), f"{state_root}/orders", "order_id", ords.SURVIVOR_ORDER, position)
    summary = ords.sales_summary(read_parts(spark, f"{state_root}/orders"))
    path = write_part(summary, f"{state_root}/summary")
    publish(spark, f"{state_root}/summary", position, [(0, path)])


def read_sales_summary(spark: SparkSession, state_root: str) -> DataFrame:
    """The regional summary as of the last finished batch, largest total first."""
    summary = read_parts(spark, f"{state_root}/summary")
    if summary is None:
        raise ValueError(f"no batch has been processed yet under {state_root}")
    return summary.orderBy(F.col("total_amount").desc_nulls_last(), "region")


def stream_sales_summary(orders_stream: DataFrame, state_root: str, checkpoint_path: str):
    """Start a streaming query keeping the regional summary current.

    Each micro-batch goes through :func:`update_sales_summary`: a later copy
    of an order replaces the one it corrects under the ``clean_sales`` rule.
    Source progress lives in ``checkpoint_path``; a batch replayed after a
    restart leaves the same state.  Read the result with
    :func:`read_sales_summary`.  Returns the started ``StreamingQuery``.
    """
    return (
        orders_stream.writeStream.foreachBatch(lambda batch, epoch: update_sales_summary(batch, state_root, epoch))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def stream_record_parse(
    lines_stream: DataFrame,
    records_path: str,
    quarantine_path: str,
    checkpoint_path: str,
):
    """Start two streaming queries: valid records (each line text once) and the quarantine.

    SHA-256 digests of the texts seen live in the streaming state of
    ``dropDuplicates``, checkpointed with the source progress, so a restart
    loads no text twice and misses none.  This state grows with the texts, so
    the session is set to keep state in RocksDB, on disk.  Both sinks are
    Parquet file sinks with exactly-once commit logs.  Returns the two started
    queries.
    """
    lines_stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    parsed = recs.parse_record_lines(lines_stream)
    valid = (
        parsed.filter(F.col("error").isNull())
        .withColumn("digest", F.unhex(F.sha2(recs.LINE_TEXT, 256)))
        .dropDuplicates(["digest"])
        .select(*RECORD_FIELDS)
    )
    rejects = parsed.filter(F.col("error").isNotNull()).select("source_file", "line_no", "value", "error")
    q1 = (
        valid.writeStream.format("parquet")
        .option("path", records_path)
        .option("checkpointLocation", f"{checkpoint_path}/records")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        rejects.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_path}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    return q1, q2


def _utc_clock(instant: Column) -> Column:
    """The wall-clock time in UTC at a whole second."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant))


def hourly_region_sales(orders_stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly order count and amount per region by order time, as a watermarked stream.

    Rows need an order time, a region and an amount.  Exact repeats arriving
    within the lateness allowance count once.  An hour is emitted once the
    watermark (latest order time seen minus ``lateness``) passes its end;
    rows for an hour already closed are dropped.  Hours still open when the
    stream stops are not in the output; a later run emits them.
    """
    rows = orders_stream.filter(
        F.col("order_ts").isNotNull() & F.col("region").isNotNull() & F.col("amount").isNotNull()
    ).select(*ords.ORDER_COLUMNS)
    # Watermarks need TIMESTAMP.  Order times are taken as UTC there and back, so
    # the session's time zone and its clock changes move no order.
    parts = [F.date_part(F.lit(p), "order_ts") for p in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")]
    rows = rows.withColumn("event_ts", F.make_timestamp_ltz(*parts, F.lit("UTC")))
    deduped = rows.withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(ords.ORDER_COLUMNS)
    return (
        deduped.groupBy(F.window("event_ts", "1 hour"), "region")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount"))
        .select(
            _utc_clock(F.col("window.start")).alias("hour_start"),
            _utc_clock(F.col("window.end")).alias("hour_end"),
            "region",
            "orders",
            "total_amount",
        )
    )


def load_hourly_region_sales(orders_stream: DataFrame, out_path: str, checkpoint_path: str):
    """Start a query appending each hour of :func:`hourly_region_sales` to a Parquet table once it closes."""
    return (
        hourly_region_sales(orders_stream)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(spark: SparkSession, *queries) -> None:
    """Wait for available-now streaming queries to finish, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
