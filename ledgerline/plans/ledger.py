"""One sales ledger from all feeds: landed orders, order CSV files and sales record lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.csv_orders import clean_csv_orders
from ledgerline.plans.orders import clean_sales
from ledgerline.plans.records import loaded_sales_records
from ledgerline.session import checkpoint_root
from ledgerline.sources import read_parquet, write_parquet


def _entries(feed: str, rows: DataFrame, product: str, amount: str, sold_at: Column) -> DataFrame:
    return rows.select(
        F.lit(feed).alias("feed"), "order_id", "customer_id", "region", F.col(product).alias("product"),
        F.col(amount).alias("amount"), sold_at.cast("timestamp_ntz").alias("sold_at"),
    )


def _order_entries(orders: DataFrame) -> DataFrame:
    return _entries("orders", clean_sales(orders), "product", "amount", F.col("order_ts"))


def _csv_entries(csv_orders: DataFrame) -> DataFrame:
    return _entries("order_csv", clean_csv_orders(csv_orders), "product", "amount_value", F.lit(None))


def consolidated_sales_ledger(
    orders: DataFrame, csv_orders: DataFrame, record_lines: DataFrame, ledger_path: str, counts_path: str
) -> DataFrame:
    """Job: write the cleaned rows of all three feeds to one table, and the rows read and kept per feed to another.

    Each feed is cleaned by its own rules and nothing is removed across feeds.
    Both tables are replaced, so a rerun after a stop gives the same outputs.
    Returns the ledger read back.
    """
    ledger = (
        _order_entries(orders)
        .union(_csv_entries(csv_orders))
        .union(_entries("records", loaded_sales_records(record_lines), "product_name", "total_amount",
                        F.col("transaction_date")))
    )
    write_parquet(ledger, ledger_path)
    written = read_parquet(orders.sparkSession, ledger_path)
    feeds = {"orders": orders, "order_csv": csv_orders, "records": record_lines}
    read = None
    for feed, rows in feeds.items():
        count = rows.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(feed).alias("feed"), "rows_read")
        read = count if read is None else read.union(count)
    kept = written.groupBy("feed").agg(F.count(F.lit(1)).alias("rows_kept"))
    write_parquet(read.join(kept, "feed", "left").fillna(0, ["rows_kept"]), counts_path)
    return written


def order_feed_reconciliation(orders: DataFrame, csv_orders: DataFrame, counts_path: str) -> DataFrame:
    """Job: list the orders that only one of the two order feeds has, or that they report differently.

    Also writes how many orders agree and how many have each finding.  Texts
    are compared exactly, but NULL equals the empty text, which CSV can't tell
    apart.  Amounts may differ by half a cent; NaN counts as no number.
    """
    checkpoint_root(orders.sparkSession)
    a, b = F.col("a.amount"), F.col("b.amount")
    number = lambda amount: amount.isNotNull() & ~F.isnan(amount)
    off = F.when(number(a) & number(b), (a != b) & (F.abs(a - b) > 0.005)).otherwise(number(a) != number(b))
    text = lambda column: F.coalesce(F.col(column), F.lit(""))
    differs = {c: text(f"a.{c}") != text(f"b.{c}") for c in ("customer_id", "region", "product")} | {"amount": off}
    both = F.col("a.feed").isNotNull() & F.col("b.feed").isNotNull()
    columns = F.array_compact(F.array(*[F.when(both & changed, F.lit(c)) for c, changed in differs.items()]))
    finding = (
        F.when(F.col("b.feed").isNull(), "only_orders")
        .when(F.col("a.feed").isNull(), "only_order_csv")
        .otherwise(F.when(F.size("differing_columns") > 0, "different").otherwise("agree"))
    )
    compared = (
        _order_entries(orders).alias("a")
        .join(_csv_entries(csv_orders).alias("b"), F.col("a.order_id") == F.col("b.order_id"), "full")
        .withColumn("differing_columns", columns)
        .select(F.coalesce("a.order_id", "b.order_id").alias("order_id"), finding.alias("finding"), "differing_columns",
                a.alias("orders_amount"), b.alias("order_csv_amount"))
        .checkpoint()
    )
    write_parquet(compared.groupBy("finding").agg(F.count(F.lit(1)).alias("orders")), counts_path)
    return compared.filter("finding <> 'agree'")
