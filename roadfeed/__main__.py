"""Run one job and write its result as Parquet.

    spark-submit --py-files roadfeed.zip roadfeed/__main__.py peak_hours /lake/feed /lake/out/peak_hours
    python -m roadfeed --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roadfeed import jobs
from roadfeed.session import configure


def job_names() -> list[str]:
    return sorted(
        name for name, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadfeed", description="Run one road-incident job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the feed's <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.error("give a job from --list, a tables folder and an output path")
    spark = configure(SparkSession.builder.appName(f"roadfeed-{args.job}").getOrCreate())
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
