"""Record-line parsing: every accept/reject rule on lines written here (made-up records)."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import records as recs

GOOD = "O1,C1,PROD-00001,Desk,Office,{q},{p},{t},{d},North,Ann"


def parse(spark, values):
    rows = [("f", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    return recs.parsed_record_lines(df).orderBy("line_no").collect()


def line(q="2", p="1.50", t="3.00", d="2024-01-15 10:20:30"):
    return GOOD.format(q=q, p=p, t=t, d=d)


@pytest.mark.parametrize(
    "value, error",
    [
        (line(), None),
        (line() + "\r", None),
        (line() + ",extra", None),
        (line() + ",,,", None),
        ("O1,C1,PROD-00001,Desk,Office,2,1.5,3.0", "field_count"),
        ("O1,C1,PROD-00001,Desk,Office,2,1.5,3.0,2024-01-15 10:20:30,North,", "field_count"),
        ("", "field_count"),
        (line(q="two"), "quantity"),
        (line(q="2.0"), "quantity"),
        (line(q=" 3"), "quantity"),
        (line(q=""), "quantity"),
        (line(q="2147483648"), "quantity"),
        (line(q="1e2"), "quantity"),
        (line(q="-4"), None),
        (line(q="+4"), None),
        (line(p=" 1.5 "), None),
        (line(p="1e3"), None),
        (line(p="inf"), None),
        (line(p="NaN"), None),
        (line(p="-inf"), None),
        (line(p="-nan"), "unit_price"),
        (line(p="1e"), "unit_price"),
        (line(d="0000-01-01 00:00:00"), "transaction_date"),
        (line(d="2024-01-01 00:00:60"), "transaction_date"),
        (line(d="2023-02-29 00:00:00"), "transaction_date"),
        (line(p="abc"), "unit_price"),
        (line(t="1,234"), "transaction_date"),
        (line(t="x"), "total_amount"),
        (line(d="2024-01-15"), "transaction_date"),
        (line(d="2024-01-15T10:20:30"), "transaction_date"),
        (line(d="2024-01-15 25:00:00"), "transaction_date"),
        (line(d="2024-02-30 00:00:00"), "transaction_date"),
        (line(d="2024-02-29 00:00:00"), None),
        (line(d="2024-1-5 1:2:3"), None),
        (line(d="2024-01-15 10:20:30.123456789"), None),
        (line(d="2024-01-15 10:20:30.1234567891"), "transaction_date"),
        (line(d="2024-01-15 10:20:30.5.5"), "transaction_date"),
    ],
)
def test_line_rules(spark, value, error):
    (row,) = parse(spark, [value])
    assert row.error == error
    fields = [row[n] for n in ("order_id", "quantity", "unit_price", "transaction_date", "sales_person")]
    if error is None:
        assert all(f is not None for f in fields)
    else:
        assert all(f is None for f in fields)


def test_typed_values(spark):
    (row,) = parse(spark, [line(q="-4", p=" 1e1 ", d="2024-1-5 1:2:3.1234567")])
    assert row.quantity == -4
    assert row.unit_price == 10.0
    assert row.transaction_date == dt.datetime(2024, 1, 5, 1, 2, 3, 123456)
    assert row.product_name == "Desk"


def test_text_fields_kept_exactly(spark):
    (row,) = parse(spark, ['O1, C1 ,P,"Desk",Office,2,1.5,3.0,2024-01-15 10:20:30,nörth ,Ann'])
    assert (row.customer_id, row.product_name, row.region) == (" C1 ", '"Desk"', "nörth ")


def test_loaded_records_dedup_by_text(spark):
    # Two files hold the same line; a third copy differs only by a trailing carriage return.
    rows = [("a", 1, line()), ("b", 1, line()), ("b", 2, line() + "\r"), ("b", 3, line(q="3")), ("c", 1, "junk")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    loaded = recs.loaded_sales_records(df).collect()
    assert sorted(r.quantity for r in loaded) == [2, 3]
    rejects = recs.record_line_rejects(df).collect()
    assert [(r.source_file, r.error) for r in rejects] == [("c", "field_count")]
    replays = {r.value: (r.file_count, r.row_count, r.first_file) for r in recs.record_line_replays(df).collect()}
    assert replays == {line(): (2, 3, "a")}


def test_parse_plan_filters_once(spark):
    rows = [("a", 1, line())]
    df = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    plan = recs.loaded_sales_records(df)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_strict_mode_fails_on_a_bad_line(spark):
    df = spark.createDataFrame([("f", 1, line()), ("f", 2, line(q="x"))], "source_file string, line_no long, value string")
    assert recs.parse_record_lines(df.limit(1), strict=True).count() == 1
    with pytest.raises(Exception, match="bad record line: quantity"):
        recs.parse_record_lines(df, strict=True).collect()
