"""Helpers that compare a Spark report with its SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

REGISTERS = ("applications", "risks", "controls", "control_tests", "incidents", "issues_actions")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in REGISTERS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, norm_rows(rel.fetchall())


def spark_rows(df):
    return df.columns, norm_rows([tuple(r) for r in df.collect()])


def diff(spark_result, sql_result, limit: int = 5) -> str:
    (sc, sr), (dc, dr) = spark_result, sql_result
    if sc != dc:
        return f"columns differ: spark {sc} vs sql {dc}"
    if sr == dr:
        return ""
    from collections import Counter
    a, b = Counter(sr), Counter(dr)
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows differ ({len(sr)} vs {len(dr)}): spark-only {only_s} sql-only {only_d}"
