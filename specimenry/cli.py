"""Run a ready-made job from the command line.

    python -m specimenry --list
    python -m specimenry dataset_occurrence_counts /data/collections --out /data/reports/counts
    python -m specimenry reconcile_images /data/collections --show 20

A job reads its tables from the given folder (one ``<table>.parquet`` each)
and its result is written as Parquet (or CSV with ``--csv``) to a new
``--out`` folder, or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from specimenry.jobs import (folder_jobs, literature_jobs, occurrence_jobs, reconcile_jobs,
                             specimen_jobs, worklist_jobs)

# Modules whose (spark, root) functions are jobs.
MODULES = (occurrence_jobs, literature_jobs, folder_jobs, reconcile_jobs, specimen_jobs,
           worklist_jobs)


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, root)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _summary(fn: Callable) -> str:
    doc = (fn.__doc__ or "").strip().splitlines()
    return doc[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    """List the jobs, or run one and write or show its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m specimenry",
                                     description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--master", help="Spark master, for runs outside a cluster")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name:38s} {_summary(registry[name])}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables:
        parser.error("the tables folder is required")

    from specimenry.session import build_session

    spark = build_session(f"specimenry-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables)
    if args.out and args.csv:
        from specimenry.sources.sinks import csv_options, render_booleans

        render_booleans(result).write.options(**csv_options("csv")).csv(args.out)
    elif args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0
