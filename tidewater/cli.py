"""Run one named job from the command line and write its result.

    spark-submit tidewater/cli.py shop_category_payments /data/tables /data/out/category_payments
    python -m tidewater.cli --list

The result is written as Parquet (or CSV with ``--format csv``) to an
output folder that must not exist yet, unless ``--mode append`` adds to it.  Job parameters are passed as ``--param name=value``;
values are read as JSON when they parse (numbers, lists, null), else as text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from tidewater.jobs import auction, bank, lookups, members, retail, shop, shop_insights, shop_loads, shop_people, staff, upserts

JOB_MODULES = (shop, shop_insights, shop_people, shop_loads, retail, auction, bank, staff, members, lookups, upserts)


def jobs() -> dict[str, Callable]:
    """Every job function ``name(spark, root, ...)`` of the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit status."""
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--mode", choices=("errorifexists", "append"), default="errorifexists",
                        help="what to do when the output folder exists (default: fail)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.root or not args.output:
        parser.error("root and output are required")
    params = dict(p.split("=", 1) for p in args.param)

    from tidewater.session import build_session
    spark = build_session(app_name=f"tidewater-{args.job}")
    result = registry[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
