"""Command line: run one job over a folder of tables and write or show its result.

    python -m slotwise list
    python -m slotwise run confirmed_deliveries /data/delivery --out /data/out/report
    python -m slotwise run kpi_cards /data/delivery --as-of 2026-06-30T12:00 --show 20

On a cluster, submit the same module with spark-submit; the session takes its master, resources
and `spark.checkpoint.dir` from the submit configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from slotwise.plans import activity, bookings, contacts, dashboard, reports, scheduling, storage, tracking
from slotwise.policy import DEFAULT_POLICY
from slotwise.session import build_session
from slotwise.streaming import login_codes, quotas, request_queue, tracking_status

MODULES = (reports, bookings, dashboard, tracking, scheduling, contacts, activity, storage, tracking_status, quotas,
           login_codes, request_queue)


def jobs() -> dict:
    """Every public job function: first two parameters are (spark, base_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and runnable:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slotwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet for every table")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--as-of", help="reference time, ISO format (default: newest booking time)")
    run.add_argument("--cutoff", help="first order day of the reports, ISO format")
    run.add_argument("--master", help="Spark master for a local run, such as local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m slotwise list`")
    fn = registry[args.job]
    spark = build_session(f"slotwise-{args.job}", master=args.master)
    kwargs = {}
    if "policy" in inspect.signature(fn).parameters and (args.as_of or args.cutoff):
        policy = DEFAULT_POLICY
        if args.as_of:
            policy = policy.with_(as_of=dt.datetime.fromisoformat(args.as_of))
        if args.cutoff:
            policy = policy.with_(cutoff=dt.datetime.fromisoformat(args.cutoff))
        kwargs["policy"] = policy
    result = fn(spark, args.base_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
