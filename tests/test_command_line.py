"""The command line runs the batch jobs on the active session."""

from __future__ import annotations

import pytest

from ledgerline.__main__ import build_parser, main
from ledgerline.sources import read_parquet


def test_parser_requires_a_job():
    with pytest.raises(SystemExit):
        build_parser().parse_args([])


def test_load_sales_records_from_the_command_line(spark, data_root, tmp_path):
    lines = str(data_root / "sf0.001" / "record_lines.parquet")
    n = main(["load-sales-records", lines, str(tmp_path / "records"), str(tmp_path / "quarantine")], spark)
    assert n > 0
    assert read_parquet(spark, str(tmp_path / "quarantine")).columns == ["source_file", "line_no", "value", "error"]


def test_sales_summary_job_from_the_command_line(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up orders for the test.
    (landing / "a.csv").write_text("order_id,customer_id,region,amount,product\nO1,C1,North,2.5,p\nO2,C2,North,1,q\n")
    n = main(["sales-summary-job", str(landing), str(tmp_path / "pq"), str(tmp_path / "csv")], spark)
    assert n == 1
