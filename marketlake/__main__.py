"""Run a marketlake job from the command line.

    python -m marketlake list
    python -m marketlake run JOB TABLES_DIR [--set NAME=VALUE ...] [--out DIR] [--master URL] [--show N]

``run`` computes the job over the tables in TABLES_DIR.  With ``--out`` the
result is written there as Parquet; otherwise the first rows are printed.
``--set`` gives a parameter of the job, such as ``--set start=2025-10-01``; times
are in ISO format and UTC unless they name another zone.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from marketlake.plans import jobs, load
from marketlake.streaming import jobs as streams


def registry() -> dict:
    """Every job taking (spark, tables_dir, ...) by name."""
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    found["full_load"] = load.full_load
    return found


def parameters(job: Callable, given: list[str]) -> dict:
    """Job parameters from NAME=VALUE texts, each read as the type of its default."""
    known = {n: p.default for n, p in list(inspect.signature(job).parameters.items())[2:]}
    found = {}
    for entry in given:
        name, separator, value = entry.partition("=")
        if name not in known or not separator:
            raise ValueError(f"{entry!r} is not NAME=VALUE with one of: {', '.join(known)}")
        default = known[name]
        if isinstance(default, datetime):
            at = datetime.fromisoformat(value)
            found[name] = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
        else:
            found[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", help="Spark master, for example local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    known = registry()
    if args.command == "list":
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known:
        print(f"unknown job {args.job!r}; see: python -m marketlake list", file=sys.stderr)
        return 2

    try:
        chosen = parameters(known[args.job], args.set)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2

    from marketlake.session import build_session

    spark = build_session(f"marketlake-{args.job}", args.master)
    result = known[args.job](spark, args.tables_dir, **chosen)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
