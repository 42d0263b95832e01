"""The command line writes reports and runs the scheduled refresh."""

import datetime as dt
import os

from riskloom.__main__ import main
from riskloom.jobs.export import read_report


def test_report_and_refresh_from_the_command_line(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "top")
    assert main(["--local", "report", "top_risks", "--data", folder, "--out", out, "--as-of", "2026-06-01"]) == 0
    rows = spark.read.parquet(out).orderBy("rank_no").collect()
    assert [r.rank_no for r in rows] == list(range(1, 21))
    store = os.path.join(scratch, "store")
    assert main(["--local", "refresh", "--data", folder, "--store", store, "--as-of", "2026-06-01"]) == 0
    assert read_report(spark, store, "risk_base", dt.date(2026, 6, 1)).count() == spark.read.parquet(os.path.join(folder, "risks.parquet")).count()
