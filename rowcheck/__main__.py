"""Command line: run one job over a folder of tables and write its result.

    spark-submit -m rowcheck gold_daily_summary --data /lake/tables --out /lake/reports/daily
    python -m rowcheck --list

The result is written as Parquet (or CSV with ``--format csv``), replacing earlier output.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rowcheck.plans import causes, dashboard, digest, gold, landing, profiles, publish, validation

RENAMED = {"evaluate_events_job": "evaluate_events"}


def _jobs() -> dict:
    """Every public function of the job modules that takes a session and a folder of tables, by name."""
    found = {}
    for module in (causes, dashboard, digest, gold, landing, profiles, publish, validation):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            takes_tables = list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
            if job.__module__ == module.__name__ and takes_tables and not name.startswith("_"):
                found[RENAMED.get(name, name)] = job
    return found


JOBS = _jobs()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowcheck", description="Run one rowcheck job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result; printed when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in JOBS or not args.data:
        parser.error("a known job and --data are required")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rowcheck-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
