"""Every report with an SQL statement returns the same rows as that statement run in DuckDB."""

import os

import pytest

from oracle import diff, duck, spark_rows, sql_rows
from riskloom import runs
from riskloom.plans import report_sql as Q
from riskloom.sources.intake import REGISTER_INTAKE_SQL

DATES = {"prev_as_of": "2026-03-01", "start": "2025-01-31", "end": "2026-05-31"}
STATEMENTS = sorted(n[: -len("_SQL")].lower() for n in dir(Q) if n.endswith("_SQL"))
# The 'odd' copy holds NULLs, repeated rows and repeated keys; sf0.001 is the clean small scale.
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    sql = Q.render(getattr(Q, name.upper() + "_SQL"), "2026-06-01", **DATES)
    expected = sql_rows(duck(folder), sql)
    got = spark_rows(getattr(runs, name)(spark, folder))
    assert diff(got, expected) == ""


@pytest.mark.parametrize("dataset", DATASETS)
def test_register_intake_matches_sql(spark, data_root, dataset, scratch):
    folder = os.path.join(data_root, dataset)
    got = spark_rows(runs.register_intake(spark, folder, scratch))
    assert diff(got, sql_rows(duck(folder), REGISTER_INTAKE_SQL)) == ""
