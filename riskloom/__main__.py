"""Command line: run a report or one of the scheduled jobs.

    spark-submit --py-files riskloom.zip riskloom/__main__.py refresh \
        --data /registers --store /reports --as-of 2026-06-01
    python -m riskloom --local report executive_summary_ranked --data /registers --out /tmp/summary

Subcommands: ``report`` (any report in ``riskloom.runs``, written as Parquet
or CSV), ``refresh`` (nine report tables for one date), ``backfill``
(ranked summary at month ends), ``intake`` (typed registers and a
quarantine) and ``share`` (a copy with pseudonyms for people's names; the
secret comes from the environment variable ``PSEUDONYM_SECRET``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

from riskloom import runs
from riskloom.policy import DEFAULT_AS_OF


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _reports() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(runs, inspect.isfunction)
                  if f.__module__ == runs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__.splitlines()[0])
    parser.add_argument("--local", action="store_true", help="run on local[*] instead of the submitted master")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="spark.sql.shuffle.partitions (default: the cluster's setting)")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="compute one report and write it")
    rep.add_argument("name", choices=_reports())
    rep.add_argument("--data", required=True, help="folder with <register>.parquet files")
    rep.add_argument("--out", required=True)
    rep.add_argument("--as-of", type=_date)
    rep.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    ref = sub.add_parser("refresh", help="store the nine reports for one date")
    ref.add_argument("--data", required=True)
    ref.add_argument("--store", required=True)
    ref.add_argument("--as-of", type=_date, default=DEFAULT_AS_OF)

    back = sub.add_parser("backfill", help="ranked executive summary at every month end")
    back.add_argument("--data", required=True)
    back.add_argument("--store", required=True)
    back.add_argument("--start", type=_date, required=True)
    back.add_argument("--end", type=_date, required=True)

    intake = sub.add_parser("intake", help="typed registers and a quarantine of unusable rows")
    intake.add_argument("--data", required=True)
    intake.add_argument("--out", required=True)
    intake.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    share = sub.add_parser("share", help="copy the registers with pseudonyms for people's names")
    share.add_argument("--data", required=True)
    share.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    if args.command == "share" and not os.environ.get("PSEUDONYM_SECRET"):
        parser.error("set PSEUDONYM_SECRET to the secret of the pseudonyms")
    from riskloom.session import build_session

    spark = build_session("local[*]" if args.local else None, args.shuffle_partitions)
    if args.command == "report":
        fn = getattr(runs, args.name)
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
        df = fn(spark, args.data, **kwargs)
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    elif args.command == "refresh":
        runs.risk_reporting_refresh(spark, args.data, args.as_of, store=args.store).show(truncate=False)
    elif args.command == "backfill":
        rows = runs.as_of_backfill(spark, args.data, args.start, args.end, store=args.store)
        by_date = rows.groupBy("as_of").count().orderBy("as_of")
        by_date.show(max(1, by_date.count()), truncate=False)
    elif args.command == "intake":
        runs.register_intake(spark, args.data, args.out, args.format).show(truncate=False)
    elif args.command == "share":
        runs.shareable_registers(spark, args.data, os.environ["PSEUDONYM_SECRET"], args.out).groupBy("table_name", "column_name").count().show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
