"""Run one job from the command line.

    python -m cairn list
    python -m cairn JOB DATA_FOLDER [--out PATH] [--show N]

JOB is a job name without the ``_job`` suffix (``python -m cairn list`` prints
them).  The result is written as Parquet to PATH when given, else its first N
rows are shown.  Under spark-submit, ship the package with ``--py-files``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cairn.plans import appointments, campaigns, changes, ingest, patient_history, retail, risk_model, store_sales

MODULES = [retail, campaigns, store_sales, changes, appointments, patient_history, ingest, risk_model]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cairn", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    known = jobs()
    if args.job == "list":
        for name in sorted(known):
            print(name)
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing data folder; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cairn {args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
