"""Validation rules for customer account rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An email, once trimmed: exactly one @, something before it, and after it a
# part holding a dot with at least one character on each side; no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# A registration date: four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def is_iso_calendar_date(c: Column) -> Column:
    """TRUE when ``c`` is exactly ``yyyy-MM-dd`` and names a real calendar date."""
    return F.coalesce(c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def account_rule_violations() -> Column:
    """Array of the rules an account row breaks, in rule order (empty when it breaks none)."""
    email = trim_space(F.col("email"))
    points = F.col("loyalty_points")
    email_missing = email.isNull() | (email == "")
    checks = [
        ("email_missing", email_missing),
        ("email_format", ~email_missing & ~email.rlike(EMAIL_PATTERN)),
        ("points_missing", points.isNull()),
        ("points_negative", points < 0),
        ("registration_date", ~is_iso_calendar_date(F.col("registration_date"))),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())
