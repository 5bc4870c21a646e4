r"""Run one analysis by name and write its result.

    python -m caseshare list
    python -m caseshare run state_representation --tables /data/tables --out /data/out/state
    spark-submit --py-files caseshare.zip caseshare/__main__.py run county_fit_test \
        --tables hdfs:///tables --out hdfs:///out/fit --format csv

The tables folder holds ``<table>.parquet`` inputs; the result is written to ``--out`` as
Parquet (default) or CSV with a header. ``--out`` must not exist yet.

The county comparison can also start from delivered CSV files, for a state, county and ages
of your choice:

    python -m caseshare county-report --cases cases.csv --census census.csv --state NY \
        --state-name "New York" --county "Kings County" --ages "50 to 64 years" "65+ years" --out /data/out/kings
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caseshare import jobs
from caseshare.domains import AGE_BANDS
from caseshare.session import build_session

# Helpers of the jobs module that are not analyses.
_NOT_JOBS = {"load_cases", "analysis_cases", "load_census", "smallest_states"}


def available_jobs() -> dict:
    """Analyses of :mod:`caseshare.jobs`, by name."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _NOT_JOBS:
            if list(inspect.signature(fn).parameters) == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caseshare", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis and write its result")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    report = sub.add_parser("county-report", help="compare the counties of one state, from CSV files")
    report.add_argument("--cases", required=True, help="case line list, CSV with a header")
    report.add_argument("--census", required=True, help="census estimate file, CSV with a header")
    report.add_argument("--state", required=True, help="state abbreviation, as the cases spell it")
    report.add_argument("--state-name", required=True, help="state name, as the census spells it")
    report.add_argument("--county", default=None, help="county name, as the census spells it (default: all)")
    report.add_argument("--ages", nargs="+", choices=list(AGE_BANDS), default=None,
                        help="adjoining age bands (default: all adults)")
    for command in (run, report):
        command.add_argument("--out", required=True, help="where to write the result (must not exist)")
        command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        command.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.command == "run" and args.name not in found:
        parser.error(f"unknown analysis {args.name!r}; see 'python -m caseshare list'")
    spark = build_session(args.master)
    if args.command == "run":
        result = found[args.name](spark, args.tables)
    else:
        result = jobs.county_report_from_csv(spark, args.cases, args.census, args.state, args.state_name,
                                             args.county, args.ages)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
