"""Jobs over raw sales record lines: parsing, quarantine, loading and record reports.

A record line holds eleven comma-separated fields with no quoting: order_id,
customer_id, product_id, product_name, category, quantity, unit_price,
total_amount, transaction_date, region, sales_person.  Lines arrive in
files; the same line text may arrive again in a later file or a file may be
loaded twice, and such replays are loaded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parsing import (
    RECORD_FIELDS,
    parse_double,
    parse_int,
    parse_timestamp,
    strip_line_end,
)
from ledgerline.operators import transforms as tx
from ledgerline.operators.ranking import competition_rank
from ledgerline.session import checkpoint_root, fresh_dir
from ledgerline.sources import read_parquet, write_parquet, write_partitioned

LINE_TEXT = "line_text"


def parse_record_lines(lines: DataFrame, value_col: str = "value", strict: bool = False) -> DataFrame:
    """Parse each line into the eleven typed record fields plus ``error``.

    One trailing carriage return is removed, then all trailing commas, then
    the text is split at every comma.  ``error`` names the first failing
    check (field_count, quantity, unit_price, total_amount,
    transaction_date) or is NULL; when it is set the eleven fields are NULL.
    The input's other columns are kept, and ``line_text`` holds the line
    without its carriage return.  With ``strict=True`` the first bad line
    fails the job instead, naming its check.
    """
    staged = lines.withColumn(LINE_TEXT, strip_line_end(F.col(value_col))).withColumn(
        "__f", F.split(F.regexp_replace(F.col(LINE_TEXT), r",+\z", ""), ",", -1)
    )
    raw = {name: F.get(F.col("__f"), i) for i, name in enumerate(RECORD_FIELDS)}
    typed = {
        "quantity": parse_int(raw["quantity"]),
        "unit_price": parse_double(raw["unit_price"]),
        "total_amount": parse_double(raw["total_amount"]),
        "transaction_date": parse_timestamp(raw["transaction_date"]),
    }
    parsed = F.struct(
        F.size("__f").alias("__n"), *[typed.get(name, raw[name]).alias(name) for name in RECORD_FIELDS]
    )
    # Emitting the parsed record through a generator evaluates the parsing
    # once per line: filters on the error (such as "valid lines only") stay
    # above it instead of being rewritten into copies of every check.
    staged = staged.select(*lines.columns, LINE_TEXT, F.inline(F.array(parsed)))
    error = (
        F.when(F.col("__n") < len(RECORD_FIELDS), F.lit("field_count"))
        .when(F.col("quantity").isNull(), F.lit("quantity"))
        .when(F.col("unit_price").isNull(), F.lit("unit_price"))
        .when(F.col("total_amount").isNull(), F.lit("total_amount"))
        .when(F.col("transaction_date").isNull(), F.lit("transaction_date"))
    )
    if strict:
        error = F.when(error.isNotNull(), F.raise_error(F.concat(F.lit("bad record line: "), error)))
    staged = staged.withColumn("error", error)
    return staged.select(
        *lines.columns,
        LINE_TEXT,
        *[F.when(F.col("error").isNull(), F.col(n)).alias(n) for n in RECORD_FIELDS],
        "error",
    )


def parsed_record_lines(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, <eleven fields>, error)`` for every line, repeats included."""
    return parse_record_lines(lines).select("source_file", "line_no", *RECORD_FIELDS, "error")


def record_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines failing parsing, with the original value (carriage return included) and the reason."""
    return parse_record_lines(lines).filter(F.col("error").isNotNull()).select(
        "source_file", "line_no", "value", "error"
    )


def loaded_sales_records(lines: DataFrame) -> DataFrame:
    """Valid records, one per distinct line text (replays loaded once).

    Equal texts parse equally, so the distinct texts are found first (a
    partial aggregate that collapses replays map-side) and each is parsed once.
    """
    texts = lines.select(strip_line_end(F.col("value")).alias("value")).distinct()
    parsed = parse_record_lines(texts)
    return parsed.filter(F.col("error").isNull()).select(*RECORD_FIELDS)


def load_sales_records(
    lines: DataFrame,
    records_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Job: load valid records partitioned by sale date and quarantine bad lines.

    The records folder is replaced with one ``sale_date=yyyy-MM-dd`` folder per
    day; the quarantine folder is replaced with the rejected lines and their
    error.  Returns the loaded records read back from the written table.
    """
    spark = lines.sparkSession
    records = loaded_sales_records(lines).withColumn("sale_date", F.to_date("transaction_date"))
    write_partitioned(records, records_path, ["sale_date"])
    write_parquet(record_line_rejects(lines), quarantine_path)
    return read_parquet(spark, records_path).select(*RECORD_FIELDS)


def load_sales_records_fresh(lines: DataFrame) -> DataFrame:
    """:func:`load_sales_records` into new folders under the session's checkpoint folder."""
    spark = lines.sparkSession
    return load_sales_records(lines, fresh_dir(spark, "sales_records"), fresh_dir(spark, "record_quarantine"))


def add_line_total(lines: DataFrame) -> DataFrame:
    """Valid parsed lines with ``line_value`` = quantity × unit_price."""
    valid = parse_record_lines(lines).filter(F.col("error").isNull())
    priced = valid.select("source_file", "line_no", "quantity", "unit_price")
    return tx.add_column(priced, "line_value", F.col("quantity") * F.col("unit_price"))


def record_line_replays(lines: DataFrame) -> DataFrame:
    """Line texts found in two or more files, with file and row counts and the first file."""
    texts = lines.select(strip_line_end(F.col("value")).alias("value"), "source_file")
    per_file = texts.groupBy("value", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.sum("n").alias("row_count"),
            F.min("source_file").alias("first_file"),
        )
        .filter(F.col("file_count") >= 2)
    )


def _expected_total() -> Column:
    return F.col("quantity") * F.col("unit_price")


def record_amount_mismatches(records: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Loaded records whose total_amount differs from quantity × unit_price by more than ``tolerance``."""
    return records.filter(F.abs(F.col("total_amount") - _expected_total()) > tolerance).select(
        "order_id", "product_id", "quantity", "unit_price", "total_amount", _expected_total().alias("expected_total")
    )


def unknown_product_lines(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products on loaded records that are missing from the catalog.

    Lines are counted before the join, so a popular product is one row there.
    """
    sold = records.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("long").alias("quantity_sum")
    )
    return sold.join(catalog.select("product_id"), "product_id", "left_anti")


def catalog_price_deviation(records: DataFrame, catalog: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per priced catalog product sold at least once: lines sold and lines off the catalog price.

    Lines are counted per product and price before the join.
    """
    priced = catalog.filter(F.col("unit_price").isNotNull()).select(
        "product_id", F.col("unit_price").alias("catalog_price")
    )
    sold = records.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("lines"))
    off = F.abs(F.col("unit_price") - F.col("catalog_price")) > tolerance
    return sold.join(priced, "product_id").groupBy("product_id", "catalog_price").agg(
        F.sum("lines").alias("line_count"), F.sum(F.when(off, F.col("lines")).otherwise(0)).alias("deviating_lines")
    )


def category_region_sales(records: DataFrame) -> DataFrame:
    """Lines, quantity and total amount per exact (category, region) pair."""
    return records.groupBy("category", "region").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("quantity_sum"),
        F.sum("total_amount").alias("amount_sum"),
    )


def sales_person_totals(records: DataFrame) -> DataFrame:
    """Lines, distinct orders and total amount per sales person."""
    return records.groupBy("sales_person").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_amount").alias("amount_sum"),
    )


def product_sales_ranking(records: DataFrame) -> DataFrame:
    """Products by quantity sold, with a competition rank (ties share, gaps follow)."""
    per_product = records.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("quantity_sum"), F.count(F.lit(1)).alias("line_count")
    )
    # The ranking reads its input twice; the lines are parsed once.
    checkpoint_root(records.sparkSession)
    return competition_rank(per_product.checkpoint(), [], "quantity_sum", "sales_rank")


def category_price_stats(records: DataFrame) -> DataFrame:
    """Line count and lowest, highest and mean unit price per category."""
    return records.groupBy("category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.avg("unit_price").alias("avg_price"),
    )


def approx_top_products(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all records, with their record counts.

    The counts are exact (a partial aggregate per product), which meets any
    stated estimate bound; the total is a scalar subquery, so the plan stays
    lazy and nothing is collected.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    counts = records.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.filter(F.col("approx_lines") >= total * F.lit(min_share))


def products_bought_together(records: DataFrame) -> DataFrame:
    """Pairs of products that share an order: orders with both and with each, and the lift over chance.

    An order makes a row per pair of its own distinct products, which is what
    is asked for; those rows are counted before they are shuffled.
    """
    checkpoint_root(records.sparkSession)
    baskets = records.filter("order_id != '' AND product_id != ''").select("order_id", "product_id").distinct().checkpoint()
    orders = baskets.select(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (
        first.join(second, "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


RECORD_LINE_REPLAYS_SQL = r"""
SELECT regexp_replace(value, '\r$', '') AS value, count(DISTINCT source_file) AS file_count,
       count(*) AS row_count, min(source_file) AS first_file
FROM record_lines GROUP BY 1 HAVING count(DISTINCT source_file) >= 2
"""


# DuckDB statement of parse_record_lines: the same checks as regular
# expressions, and calendar validity through a cast of the rebuilt timestamp.
PARSED_LINES_SQL = r"""
WITH l AS (
  SELECT source_file, line_no, value, regexp_replace(value, '\r$', '') AS line_text FROM record_lines
), s AS (
  SELECT *, string_split(regexp_replace(line_text, ',+$', ''), ',') AS f FROM l
), d AS (
  SELECT *, f[9] AS ts_text,
         regexp_full_match(f[9], '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,9}))?') AS ts_ok
  FROM s
), t AS (
  SELECT source_file, line_no, value, line_text, len(f) AS n,
    f[1] AS order_id, f[2] AS customer_id, f[3] AS product_id, f[4] AS product_name, f[5] AS category,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(f[7], '\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan))\s*')
         THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_full_match(f[8], '\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan))\s*')
         THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS total_amount,
    CASE WHEN ts_ok
          AND CAST(regexp_extract(ts_text, '^([0-9]{4})', 1) AS INTEGER) >= 1
          AND CAST(regexp_extract(ts_text, ' ([0-9]{1,2}):', 1) AS INTEGER) <= 23
          AND CAST(regexp_extract(ts_text, ':([0-9]{1,2}):', 1) AS INTEGER) <= 59
          AND CAST(regexp_extract(ts_text, ':([0-9]{1,2})(\.|$)', 1) AS INTEGER) <= 59
         THEN TRY_CAST(printf('%s-%02d-%02d %02d:%02d:%02d.%s',
                 regexp_extract(ts_text, '^([0-9]{4})', 1),
                 CAST(regexp_extract(ts_text, '^[0-9]{4}-([0-9]{1,2})', 1) AS INTEGER),
                 CAST(regexp_extract(ts_text, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1) AS INTEGER),
                 CAST(regexp_extract(ts_text, ' ([0-9]{1,2}):', 1) AS INTEGER),
                 CAST(regexp_extract(ts_text, ':([0-9]{1,2}):', 1) AS INTEGER),
                 CAST(regexp_extract(ts_text, ':([0-9]{1,2})(\.|$)', 1) AS INTEGER),
                 rpad(substr(regexp_extract(ts_text, '\.([0-9]{1,9})$', 1), 1, 6), 6, '0')) AS TIMESTAMP)
    END AS transaction_date,
    f[10] AS region, f[11] AS sales_person
  FROM d
), e AS (
  SELECT *, CASE WHEN n < 11 THEN 'field_count' WHEN quantity IS NULL THEN 'quantity'
                 WHEN unit_price IS NULL THEN 'unit_price' WHEN total_amount IS NULL THEN 'total_amount'
                 WHEN transaction_date IS NULL THEN 'transaction_date' END AS error
  FROM t
)
SELECT source_file, line_no, value, line_text,
  CASE WHEN error IS NULL THEN order_id END AS order_id,
  CASE WHEN error IS NULL THEN customer_id END AS customer_id,
  CASE WHEN error IS NULL THEN product_id END AS product_id,
  CASE WHEN error IS NULL THEN product_name END AS product_name,
  CASE WHEN error IS NULL THEN category END AS category,
  CASE WHEN error IS NULL THEN quantity END AS quantity,
  CASE WHEN error IS NULL THEN unit_price END AS unit_price,
  CASE WHEN error IS NULL THEN total_amount END AS total_amount,
  CASE WHEN error IS NULL THEN transaction_date END AS transaction_date,
  CASE WHEN error IS NULL THEN region END AS region,
  CASE WHEN error IS NULL THEN sales_person END AS sales_person,
  error
FROM e
"""

_FIELDS_SQL = ("order_id, customer_id, product_id, product_name, category, quantity, unit_price, total_amount, "
               "transaction_date, region, sales_person")

PARSE_RECORD_LINES_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT source_file, line_no, {_FIELDS_SQL}, error FROM parsed
"""

RECORD_LINE_REJECTS_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT source_file, line_no, value, error FROM parsed WHERE error IS NOT NULL
"""

ADD_LINE_TOTAL_SQL = f"""
WITH parsed AS ({PARSED_LINES_SQL})
SELECT source_file, line_no, quantity, unit_price, quantity * unit_price AS line_value
FROM parsed WHERE error IS NULL
"""

# The loaded records: one row per distinct valid line text.
_LOADED_CTE = f"""
WITH parsed AS ({PARSED_LINES_SQL}),
loaded AS (
  SELECT {_FIELDS_SQL} FROM (SELECT DISTINCT line_text, {_FIELDS_SQL} FROM parsed WHERE error IS NULL) x
)
"""

LOAD_SALES_RECORDS_SQL = _LOADED_CTE + "SELECT * FROM loaded"

RECORD_AMOUNT_MISMATCHES_SQL = _LOADED_CTE + """
SELECT order_id, product_id, quantity, unit_price, total_amount, quantity * unit_price AS expected_total
FROM loaded WHERE abs(total_amount - quantity * unit_price) > 0.005
"""

UNKNOWN_PRODUCT_LINES_SQL = _LOADED_CTE + """
SELECT product_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity_sum FROM loaded
WHERE product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id
"""

CATALOG_PRICE_DEVIATION_SQL = _LOADED_CTE + """
SELECT c.product_id, c.unit_price AS catalog_price, count(*) AS line_count,
       count(*) FILTER (WHERE abs(l.unit_price - c.unit_price) > 0.005) AS deviating_lines
FROM loaded l JOIN product_catalog c ON l.product_id = c.product_id
WHERE c.unit_price IS NOT NULL GROUP BY c.product_id, c.unit_price
"""

CATEGORY_REGION_SALES_SQL = _LOADED_CTE + """
SELECT category, region, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity_sum,
       sum(total_amount) AS amount_sum
FROM loaded GROUP BY category, region
"""

SALES_PERSON_TOTALS_SQL = _LOADED_CTE + """
SELECT sales_person, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(total_amount) AS amount_sum
FROM loaded GROUP BY sales_person
"""

PRODUCT_SALES_RANKING_SQL = _LOADED_CTE + """
SELECT product_id, quantity_sum, line_count, CAST(rank() OVER (ORDER BY quantity_sum DESC) AS INTEGER) AS sales_rank
FROM (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity_sum, count(*) AS line_count
      FROM loaded GROUP BY product_id) p
"""

CATEGORY_PRICE_STATS_SQL = _LOADED_CTE + """
SELECT category, count(*) AS line_count, min(unit_price) AS min_price, max(unit_price) AS max_price,
       avg(unit_price) AS avg_price
FROM loaded GROUP BY category
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _LOADED_CTE + """
, b AS (SELECT DISTINCT order_id, product_id FROM loaded WHERE order_id != '' AND product_id != ''),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(a.orders) AS orders_a, any_value(c.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(a.orders) * any_value(c.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n a ON a.product_id = x.product_id JOIN n c ON c.product_id = y.product_id
GROUP BY 1, 2
"""
