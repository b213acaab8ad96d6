"""Command line: run one job over a folder of exports.

    python -m quire list
    python -m quire run title_pareto /data/exports [--csv OUT] [--show N] [--master local[8]]

``run`` prints the first rows, or writes all rows as a CSV folder with
``--csv``. Jobs take their default parameters unless ``--param NAME=VALUE``
sets one (dates as ISO text, such as date_from=2025-01-01).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quire.plans import approx, changes, contracts, database, feed, nightly, patterns, quality, reports, sales
from quire.streaming import feeds

MODULES = (sales, reports, quality, changes, contracts, approx, feed, patterns, nightly, database, feeds)


def jobs() -> dict:
    """Every public job of the library: functions of (spark, root) with optional parameters."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_source = [p.name for p in params[:2]] == ["spark", "root"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_source and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))


def parse_params(pairs: list[str]) -> dict:
    """NAME=VALUE pairs as keyword arguments; integers and decimals become numbers."""
    params = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        try:
            params[name] = int(value)
        except ValueError:
            try:
                params[name] = float(value)
            except ValueError:
                params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quire")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder of the publisher's Parquet exports")
    run.add_argument("--csv", help="write all rows as a CSV folder here")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--master", help="Spark master for a local run, such as local[8]")
    run.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter, such as country=Poland or k=3 (numbers are read as numbers)",
    )
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m quire list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from quire.session import ensure_checkpoint_dir, local_session

    if args.master:
        spark = SparkSession.builder.master(args.master).config("spark.ui.enabled", "false").getOrCreate()
    else:
        spark = SparkSession.getActiveSession() or local_session()
    ensure_checkpoint_dir(spark)
    df = registry[args.job](spark, args.root, **parse_params(args.param))
    if args.csv:
        from quire.sources.csv import write_csv

        print(f"wrote {write_csv(df, args.csv)} rows to {args.csv}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
