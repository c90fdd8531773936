"""Run a job by name: ``python -m supplyscope run <job> <data folder> [name=value ...] [--output PATH]``.

``python -m supplyscope list`` prints the job names and ``explain`` a job's
physical plan.  Under ``spark-submit``
the session takes its settings from the submit command; run directly, it
starts a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from supplyscope import jobs
from supplyscope.sources.storage import write_parquet_replacing


def job_names() -> list[str]:
    return sorted(jobs.JOBS)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m supplyscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("root", help="folder holding <table>.parquet for the eight tables")
    run.add_argument("parameters", nargs="*", metavar="name=value", help="parameters of the report, such as region=EASTHOLD")
    run.add_argument(
        "--output", help="write the result here as Parquet instead of printing it (replaces only its own earlier output)"
    )
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    explain = sub.add_parser("explain", help="print a job's physical plan without running it")
    explain.add_argument("job", choices=job_names())
    explain.add_argument("root", help="folder holding <table>.parquet for the eight tables")
    explain.add_argument("parameters", nargs="*", metavar="name=value", help="parameters of the report")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    if not all("=" in p for p in args.parameters):
        parser.error("parameters are given as name=value")
    try:
        parameters = jobs.parameter_values(args.job, dict(p.split("=", 1) for p in args.parameters))
    except ValueError as fault:
        parser.error(str(fault))
    spark = SparkSession.builder.appName(f"supplyscope {args.job}").getOrCreate()
    if args.command == "explain":
        jobs.JOBS[args.job](spark, args.root, **parameters).explain("formatted")
        return 0
    result = jobs.JOBS[args.job](spark, args.root, **parameters)
    if args.output:
        write_parquet_replacing(result, args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
