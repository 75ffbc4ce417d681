"""Parsing of raw text: comma-separated sales record lines and CSV order lines.

All checks are built-in regular expressions and casts, evaluated inside the
JVM with whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a sales record line, in position order.
RECORD_FIELDS = [
    "order_id", "customer_id", "product_id", "product_name", "category", "quantity",
    "unit_price", "total_amount", "transaction_date", "region", "sales_person",
]

# An integer: optional sign, then ASCII digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional surrounding white space, optional sign, digits
# with an optional point (or a point and digits), optional exponent; or an
# optionally signed inf or infinity, or nan, in any case.
DOUBLE_PATTERN = r"^\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan))\s*\z"
# A timestamp: yyyy-M-d H:m:s with an optional fraction of up to nine digits.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,9}))?\z"


def strip_line_end(value: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(value, r"\r\z", "")


def parse_int(text: Column) -> Column:
    """32-bit integer of a signed digit string; NULL for anything else or out of range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double of a decimal number text (spaces, exponent, inf and nan allowed); NULL otherwise."""
    return F.when(text.rlike(DOUBLE_PATTERN), F.trim(text).try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """TIMESTAMP_NTZ of ``yyyy-M-d H:m:s[.f]`` naming a real date and time; NULL otherwise.

    Fractions beyond microseconds are truncated.  Impossible dates (Feb 30,
    year 0000), hours over 23 and minutes or seconds over 59 are rejected.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIMESTAMP_PATTERN, i).cast("int")

    fraction = F.rpad(F.substring(F.regexp_extract(text, TIMESTAMP_PATTERN, 8), 1, 6), 6, "0")
    seconds = F.concat(F.lpad(part(6).cast("string"), 2, "0"), F.lit("."), fraction).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    in_range = (part(1) >= 1) & (part(4) <= 23) & (part(5) <= 59) & (part(6) <= 59)
    return F.when(text.rlike(TIMESTAMP_PATTERN) & in_range, built)
