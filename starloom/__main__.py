"""Command line: run one job over a folder of input tables and write its result.

    python -m starloom list
    python -m starloom run monthly_ticker_mentions --data /data/raw --out /data/reports/monthly
    python -m starloom run star_schema_load --data /data/raw --set warehouse=/data/warehouse --set mode=literal --show 20

Jobs are the ``run_*`` functions of the plan modules.  The output is written
as Parquet to a new path (an existing path is an error, so nothing is
overwritten); ``--show N`` prints the first rows instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starloom.plans import analyses, facts, graphs, loads, mentions, mobility, models, prices, reports, risk, upkeep, warehouse

MODULES = (mentions, prices, mobility, warehouse, facts, upkeep, reports, analyses, risk, loads, graphs, models)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="new folder for the Parquet result")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job itself")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")
    options = dict(item.partition("=")[::2] for item in args.set)
    known = list(inspect.signature(available[args.job]).parameters)[2:]
    if not set(options) <= set(known):
        parser.error(f"{args.job} takes these options: {', '.join(known) or 'none'}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data, **options)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
