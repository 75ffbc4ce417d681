"""Record-line parsing against a plain-Python statement of the same rules, on generated lines.

The lines are made up for the test: fields drawn from awkward tokens, field
counts around eleven, trailing commas and carriage returns.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.plans import records as recs

INT_TOKENS = ["2", "-4", "+7", "0", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
              " 3", "3 ", "2.0", "1e2", "", "two", "٣"]
DOUBLE_TOKENS = ["1.5", " 1.5 ", "\t2\t", "-0", ".5", "5.", "1e3", "1E-2", "inf", "-Infinity", "+INF", "nan",
                 "NaN", "-nan", "1e", "e1", "abc", "", "0x10", "1e400", "1.5d"]
DATE_TOKENS = ["2024-01-15 10:20:30", "2024-1-5 1:2:3", "2024-02-29 00:00:00", "2023-02-29 00:00:00",
               "2024-01-15", "2024-01-15T10:20:30", "2024-01-15 25:00:00", "2024-01-15 10:60:00",
               "2024-01-15 10:00:60", "2024-01-15 10:20:30.1", "2024-01-15 10:20:30.123456789",
               "2024-01-15 10:20:30.1234567890", "0000-01-01 00:00:00", "2024-13-01 00:00:00", "", "x",
               "2024-01-15 10:20:30.5.5"]
TEXT_TOKENS = ["A", " b ", "", "ü", '"q"']

DOUBLE_RE = re.compile(
    r"\s*([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan))\s*", re.ASCII
)
TS_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,9}))?")


def py_int(t: str):
    if re.fullmatch(r"[+-]?[0-9]+", t, re.ASCII) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def py_double(t: str):
    return float(t.strip(" \t\n\r\f\v")) if DOUBLE_RE.fullmatch(t) else None


def py_timestamp(t: str):
    m = TS_RE.fullmatch(t)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(8) or "")[:6].ljust(6, "0"))
    if y < 1 or h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


def py_parse(value: str):
    text = value[:-1] if value.endswith("\r") else value
    fields = re.sub(r",+\Z", "", text).split(",")
    if len(fields) < 11:
        return ("field_count", None)
    q, p, t, d = py_int(fields[5]), py_double(fields[6]), py_double(fields[7]), py_timestamp(fields[8])
    for name, v in (("quantity", q), ("unit_price", p), ("total_amount", t), ("transaction_date", d)):
        if v is None:
            return (name, None)
    return (None, (fields[0], q, p, t, d, fields[10]))


field = st.sampled_from(TEXT_TOKENS)
line = st.builds(
    lambda head, q, p, t, d, tail, n_fields, commas, cr: ",".join(
        (head + [q, p, t, d] + tail)[:n_fields]
    ) + "," * commas + ("\r" if cr else ""),
    st.lists(field, min_size=5, max_size=5),
    st.sampled_from(INT_TOKENS),
    st.sampled_from(DOUBLE_TOKENS),
    st.sampled_from(DOUBLE_TOKENS),
    st.sampled_from(DATE_TOKENS),
    st.lists(field, min_size=3, max_size=3),
    st.sampled_from([8, 10, 11, 11, 11, 12]),
    st.sampled_from([0, 0, 1, 2]),
    st.booleans(),
)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.large_base_example, HealthCheck.function_scoped_fixture],
)
@given(st.lists(line, min_size=150, max_size=250))
def test_parser_matches_python_rules(spark, lines):
    df = spark.createDataFrame(
        [("f", i, v) for i, v in enumerate(lines)], "source_file string, line_no long, value string"
    )
    got = {r.line_no: r for r in recs.parsed_record_lines(df).collect()}
    for i, value in enumerate(lines):
        error, fields = py_parse(value)
        row = got[i]
        assert row.error == error, (value, row.error, error)
        if fields is not None:
            actual = (row.order_id, row.quantity, row.unit_price, row.total_amount, row.transaction_date,
                      row.sales_person)
            assert all(same(a, b) for a, b in zip(actual, fields)), (value, actual, fields)
