"""Run one job from the command line.

    python -m ledgerloom JOB TABLES_FOLDER [--out FOLDER] [--show N] [--master local[*]]

JOB is any job name of :mod:`ledgerloom.plans` or :mod:`ledgerloom.streaming`
(for example ``staging_build`` or ``oldest_pending``).  The result is written
as Parquet to ``--out`` when given, else its first rows are printed.
``python -m ledgerloom --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerloom.plans import (
    dimensions, estimates, ingest, loads, repair, reports, review, rules, staging, updates,
)
from ledgerloom.session import build_session
from ledgerloom.streaming import (
    decisions_stream, ingest_stream, review_stream, spend_stream, staging_stream,
)

_MODULES = [ingest, dimensions, staging, review, updates, reports, estimates, loads, repair, rules,
            ingest_stream, staging_stream, review_stream, decisions_stream, spend_stream]


def jobs() -> dict:
    """Public functions callable as ``fn(spark, source_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "source_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    if args.job not in known or not args.tables:
        parser.error(f"give a known job and a tables folder (see --list); got {args.job!r}")
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
