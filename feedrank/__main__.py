"""Run one job over a data folder and store its result.

    python -m feedrank JOB DATA_DIR OUT_DIR
    spark-submit --py-files feedrank.zip feedrank/__main__.py JOB DATA_DIR OUT_DIR

JOB is any function name of :mod:`feedrank.jobs` (for example
``prepare_splits`` or ``popularity_sweep``); the result is written to OUT_DIR
as Parquet, replacing an earlier result there.  ``python -m feedrank --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys


def job_names() -> list[str]:
    from feedrank import jobs

    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedrank", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out_dir", nargs="?", help="where the result is written as Parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from feedrank import jobs

    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("feedrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"feedrank-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
