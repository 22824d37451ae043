"""Command line: list and run the reporting jobs, and run the operational jobs.

    python -m waitlens list
    python -m waitlens run park_wait_stats --source DIR --out DIR [--format csv] [--master local[*]]
    python -m waitlens consolidate --source DIR --table DIR --reports DIR [--csv DIR] [--collected DIR]
    python -m waitlens collect --source DIR --out DIR --reports DIR
    python -m waitlens consumed-files --source DIR --table DIR --out DIR
    python -m waitlens closure-reports --source DIR --out DIR [--run-date YYYY-MM-DD]
    python -m waitlens export-dimensions --source DIR --out DIR [--year 2026]
    python -m waitlens pilot-splits --source DIR --out DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from waitlens.plans import analysis, collection, consolidation, dimensions, pilot, retirement
from waitlens.session import build_session
from waitlens.sources.sinks import write_csv

MODULES = (analysis, consolidation, collection, dimensions, pilot, retirement)


def reporting_jobs() -> dict[str, Callable]:
    """Every public plan function whose parameters start with ``(spark, source_dir)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="waitlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reporting jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding one <table>.parquet per landed table")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None, help="Spark master; omit inside spark-submit")
    for name, outputs in OPERATIONS.items():
        op = sub.add_parser(name)
        op.add_argument("--source", required=True)
        for out in outputs:
            op.add_argument(f"--{out}", required=True)
        op.add_argument("--master", default=None)
        if name == "consolidate":
            op.add_argument("--csv", help="folder of collector CSV files to read instead of the ride_polls table")
            op.add_argument("--collected", help="output folder of the collect command to read as well")
        if name == "closure-reports":
            op.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
        if name == "export-dimensions":
            op.add_argument("--year", type=int, default=dimensions.HOLIDAY_YEAR)
    args = parser.parse_args(argv)

    jobs = reporting_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.command in OPERATIONS:
        spark = build_session(args.master) if args.master else build_session_from_submit()
        run_operation(spark, args)
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m waitlens list`", file=sys.stderr)
        return 2
    spark = build_session(args.master) if args.master else build_session_from_submit()
    df = jobs[args.job](spark, args.source)
    if args.format == "csv":
        write_csv(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)
    return 0


OPERATIONS = {
    "consolidate": ["table", "reports"],
    "collect": ["out", "reports"],
    "consumed-files": ["table", "out"],
    "closure-reports": ["out"],
    "export-dimensions": ["out"],
    "pilot-splits": ["out"],
}


def run_operation(spark, args) -> None:
    if args.command == "consolidate":
        consolidation.run_consolidation(spark, args.source, args.table, args.reports, args.csv, args.collected)
    elif args.command == "collect":
        collection.run_collection(spark, args.source, args.out, args.reports)
    elif args.command == "consumed-files":
        retirement.list_consumed_files(spark, args.source, args.table, args.out)
    elif args.command == "closure-reports":
        analysis.save_closure_reports(analysis.history(spark, args.source), args.out, args.run_date)
    elif args.command == "export-dimensions":
        dimensions.export_dimensions(spark, args.source, args.out, args.year)
    elif args.command == "pilot-splits":
        pilot.write_splits(pilot.pilot_feature_split(spark, args.source), args.out)


def build_session_from_submit():
    """The session configured by spark-submit (master and resources come from it)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("waitlens").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


if __name__ == "__main__":
    sys.exit(main())
