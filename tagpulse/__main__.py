"""Run one named job and write its result.

    python -m tagpulse JOB FOLDER OUTPUT [--format parquet] [--mode errorifexists]
    python -m tagpulse --list

FOLDER holds the input tables (``<table>.parquet``); OUTPUT receives the
job's result. Side outputs (quarantines, topic logs, checkpoints) go under the
session's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tagpulse.plans.registry import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tagpulse", description="Run a named tagpulse job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("JOB, FOLDER and OUTPUT are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tagpulse-{args.job}").getOrCreate()
    registry[args.job](spark, args.folder).write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
