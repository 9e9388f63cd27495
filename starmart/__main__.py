"""Command line: run the warehouse jobs from a scheduler or by hand.

    python -m starmart build   SOURCE_DIR WAREHOUSE_DIR [--run-date YYYY-MM-DD]
    python -m starmart refresh SOURCE_DIR WAREHOUSE_DIR
    python -m starmart test    WAREHOUSE_DIR
    python -m starmart land    SOURCE_DIR STAGING_DIR --run-date YYYY-MM-DD
    python -m starmart report  NAME SOURCE_DIR [--out PARQUET_DIR]

The Spark session is created with the environment's settings
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``), so the same command runs
locally or against a cluster. A failed step exits non-zero.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from starmart import streaming
from starmart.plans import analytics, checks, history, jobs, loads, models
from starmart.sources import landing, scan
from starmart.sources.store import TableStore

REPORT_MODULES = [models, analytics, checks, loads, history, streaming, scan]


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="land everything and build all models from nothing")
    build.add_argument("source_dir")
    build.add_argument("warehouse_dir")
    build.add_argument("--run-date", type=_date)
    refresh = sub.add_parser("refresh", help="run the daily refresh for every pending run date")
    refresh.add_argument("source_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--run-date", type=_date, help="bring the warehouse up to this date only")
    test = sub.add_parser("test", help="run the declared data tests over a warehouse as it is stored")
    test.add_argument("warehouse_dir")
    land = sub.add_parser("land", help="land one run date's extracts and audit them")
    land.add_argument("source_dir")
    land.add_argument("staging_dir")
    land.add_argument("--run-date", type=_date, required=True)
    report = sub.add_parser("report", help="compute one query or report")
    report.add_argument("name")
    report.add_argument("source_dir")
    report.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate()
    if args.command == "build":
        result = jobs.warehouse_build(spark, args.source_dir, args.warehouse_dir, args.run_date)
        result.show(len(jobs.MODELS), truncate=False)
        return 0 if all(r.status == "built" for r in result.collect()) else 1
    if args.command == "refresh":
        try:
            jobs.warehouse_refresh(spark, args.source_dir, args.warehouse_dir, run_date=args.run_date)
        except jobs.StepFailed as exc:
            logging.error("%s", exc)
            return 1
        return 0
    if args.command == "test":
        tests = jobs.warehouse_test(spark, args.warehouse_dir)
        tests.show(100, truncate=False)
        return 0 if tests.where("status <> 'pass'").isEmpty() else 1
    if args.command == "land":
        src = scan.SourceFolder(spark, args.source_dir)
        store = TableStore(spark, args.staging_dir)
        try:
            landing.land_run(src, store, args.run_date, markers=src.table("load_markers")).show(truncate=False)
        except landing.LoadFailed as exc:
            logging.error("%s", exc)
            return 1
        return 0
    df = _report(args.name)(spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
