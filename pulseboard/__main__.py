"""Run one job from the command line.

    python -m pulseboard JOB DATA_DIR [--out PATH] [--show N]

JOB is any public job of ``pulseboard.plans`` or ``pulseboard.streaming``
(``python -m pulseboard --list`` names them). The result is written as
Parquet to PATH, or its first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pulseboard.plans import gold, ingest, medallion, ml, sessions_jobs
from pulseboard.session import build_session
from pulseboard.streaming import session_stream, usage_stream

_MODULES = [gold, ingest, medallion, ml, sessions_jobs, usage_stream, session_stream]


def jobs() -> dict:
    """Every public function of (spark, data_dir, ...) that returns a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulseboard")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            summary = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {summary[0] if summary else ''}")
        return
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = build_session(args.master)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
