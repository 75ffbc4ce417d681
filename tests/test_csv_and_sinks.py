"""CSV reading, the CSV sales summary job, quarantine, and sink round trips.

Order lines below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import re
from pathlib import Path

import pyarrow.parquet as pq

from ledgerline.plans import csv_orders

HEADER = "order_id,customer_id,region,amount,product"

# Made-up orders with totals worked out by hand.
ORDER_LINES = [
    "W-1,K-7,Harbour,12.50,Rope",
    "W-2,K-8,Harbour,7.25,Hook",
    "W-3,K-9,Hill,100.10,Tent",
    "W-4,K-7,Lake,20.00,Oar",
    "W-5,K-7,Harbour,30.25,Net",
    "W-6,K-9,Hill,0.90,Peg",
]
SUMMARY = [("Hill", 101.0, 1), ("Harbour", 50.0, 2), ("Lake", 20.0, 1)]


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder = folder / "landing"
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_sales_summary_job_totals(spark, tmp_path):
    src = write_files(tmp_path, {"sales.csv": [HEADER] + ORDER_LINES})
    out = csv_orders.sales_summary_job(spark, src, str(tmp_path / "pq"), str(tmp_path / "csv"))
    rows = [(r.region, round(r.total_amount, 2), r.customer_count) for r in out.collect()]
    assert rows == SUMMARY
    back = csv_orders.read_summary_csv(spark, str(tmp_path / "csv")).collect()
    assert sorted((r.region, round(r.total_amount, 2), r.customer_count) for r in back) == sorted(SUMMARY)
    # A rerun replaces both outputs and returns the same rows.
    again = csv_orders.sales_summary_job(spark, src, str(tmp_path / "pq"), str(tmp_path / "csv"))
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in out.collect()]


DIRTY = [
    HEADER,
    "A1,C1,North,10,p",
    "A1,C1,North,abc,p",
    "A1,C2,North, 5 ,p",
    "A2,C3,south,NaN,p",
    "A3,,North,7,p",
    "A4,C4,,8,p",
    "A5,C5,East,\"1,234.56\",\"x, y\"",
    "A6,C6,East,1e3,\"say \"\"hi\"\"\",extra",
    "",
    "A7,C7,West,-2.5",
    "A8,C8,West,,p",
]


def brute_force_summary(lines: list[str]):
    rows = []
    for ln in lines[1:]:
        if not ln.strip():
            continue
        f = next(csv.reader(io.StringIO(ln)))
        f = (f + [""] * 5)[:5]
        rows.append([v if v != "" else None for v in f])
    num = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")

    def value(a):
        t = a.strip() if a is not None else None
        return float(t) if t is not None and num.match(t) else None

    best = {}
    for oid, cid, reg, amt, prod in rows:
        if oid is None or cid is None or amt is None:
            continue
        v = value(amt)
        key = (v is None, v if v is not None else 0, cid, reg is None, reg or "", prod is None, prod or "")
        if oid not in best or key < best[oid][0]:
            best[oid] = (key, (cid, reg, v))
    out = {}
    for _, (cid, reg, v) in best.values():
        if reg is None:
            continue
        tot, cust = out.get(reg, (None, set()))
        if v is not None:
            tot = (tot or 0.0) + v
        cust.add(cid)
        out[reg] = (tot, cust)
    return {r: (t, len(c)) for r, (t, c) in out.items()}


def test_dirty_csv_summary_matches_brute_force(spark, tmp_path):
    src = write_files(tmp_path, {"a.csv": DIRTY, "b.csv": [HEADER, "B1,C1,North,1.25,q"]})
    got = {r.region: (r.total_amount, r.customer_count)
           for r in csv_orders.csv_sales_summary(csv_orders.read_order_csv(spark, src)).collect()}
    want = brute_force_summary(DIRTY + ["B1,C1,North,1.25,q"])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1]
        assert (got[k][0] is None and want[k][0] is None) or math.isclose(got[k][0], want[k][0])


def test_read_order_csv_matches_python_csv(spark, tmp_path):
    src = write_files(tmp_path, {"a.csv": DIRTY})
    got = [tuple(r) for r in csv_orders.read_order_csv(spark, src).collect()]
    want = []
    for ln in DIRTY[1:]:
        if not ln.strip():
            continue
        f = (next(csv.reader(io.StringIO(ln))) + [""] * 5)[:5]
        want.append(tuple(v if v != "" else None for v in f))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_order_csv_rejects_reasons(spark):
    lines = [("f", i + 1, ln) for i, ln in enumerate(DIRTY + ["   ", "A9,C9,N,1,\"a,b\",z,w"])]
    df = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    got = {r.line_no: r.reason for r in csv_orders.order_csv_rejects(df).collect()}
    assert got == {3: "amount", 5: "amount", 8: "amount", 9: "field_count", 10: "blank", 11: "field_count",
                   13: "blank", 14: "field_count"}


def test_sales_summary_job_on_dirty_landed_files(spark, data_root, tmp_path):
    lines = pq.read_table(str(data_root / "odd" / "order_csv_lines.parquet")).to_pylist()
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in lines:
        by_file.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    landing = tmp_path / "landing"
    landing.mkdir()
    body = [HEADER]
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        ordered = [text for _, text in sorted(rows)]
        (landing / f"part_{i:04d}.csv").write_text("\n".join(ordered) + "\n", encoding="utf-8")
        body += ordered[1:]
    out = csv_orders.sales_summary_job(spark, str(landing), str(tmp_path / "pq"), str(tmp_path / "csv"))
    got = {r.region: (r.total_amount, r.customer_count) for r in out.collect()}
    want = brute_force_summary(body)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1]
        assert (got[k][0] is None and want[k][0] is None) or math.isclose(got[k][0], want[k][0], rel_tol=1e-9)


def test_inferred_csv_types(spark, tmp_path):
    clean = write_files(tmp_path, {"a.csv": [HEADER, "O1,C1,North,2.5,p", "O2,C2,South,10,q"]})
    df = csv_orders.read_order_csv_inferred(spark, clean)
    assert dict(df.dtypes)["amount"] == "double"
    assert df.count() == 2
    other = tmp_path / "dirty"
    other.mkdir()
    dirty = write_files(other, {"b.csv": DIRTY})
    assert dict(csv_orders.read_order_csv_inferred(spark, dirty).dtypes)["amount"] == "string"


def test_order_csv_rejects_match_python_csv_on_dirty_lines(spark, data_root):
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", re.ASCII)
    df = spark.read.parquet(str(data_root / "odd" / "order_csv_lines.parquet"))
    got = {(r.source_file, r.line_no): r.reason for r in csv_orders.order_csv_rejects(df).collect()}
    want = {}
    for r in df.collect():
        if r.line_no == 1:
            continue
        key = (r.source_file, r.line_no)
        if r.line.strip(" \t\n\r\f\v") == "":
            want[key] = "blank"
            continue
        fields = next(csv.reader(io.StringIO(r.line)))
        if len(fields) != 5:
            want[key] = "field_count"
        elif fields[3] != "" and not number.fullmatch(fields[3].strip(" \t\n\r\f\v")):
            want[key] = "amount"
    assert got == want


def test_long_quoted_field_is_counted(spark):
    long = f'A1,C1,North,5,"{"x" * 100_000}, ""y"""'
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, long)], "source_file string, line_no long, line string")
    assert csv_orders.order_csv_rejects(lines).count() == 0
