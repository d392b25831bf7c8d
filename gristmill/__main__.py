"""Run one named job over a folder of tables and write its result as Parquet.

    python -m gristmill daily_sales_totals /data/tables /data/out/daily_totals
    python -m gristmill --list

Under spark-submit the cluster's settings apply; locally the session uses every core.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gristmill.plans import models, orders, sales, statements, tables, workload

MODULES = (sales, orders, workload, statements, tables, models)


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are
    (spark, root)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gristmill", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root or not args.out:
        parser.error("need a known job, a table folder and an output path (see --list)")
    from gristmill.session import build_session
    spark = build_session(f"gristmill-{args.job}", master=args.master)
    available[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
