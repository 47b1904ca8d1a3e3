"""Run one job from the command line and store its result.

    spark-submit --py-files carelake.zip -m carelake JOB TABLE_FOLDER OUTPUT_FOLDER
    python -m carelake JOB TABLE_FOLDER OUTPUT_FOLDER [--master local[*]]

JOB is any job in ``carelake.jobs``; ``python -m carelake --list`` prints
them. The result is written as Parquet under OUTPUT_FOLDER/JOB.
"""

from __future__ import annotations

import argparse
import sys

from carelake import jobs
from carelake.session import build_session


def available() -> list[str]:
    return sorted(n for n, j in vars(jobs).items()
                  if callable(j) and not n.startswith("_") and getattr(j, "__module__", "") == jobs.__name__
                  and n not in ("nightly_reports",))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in available():
        parser.print_usage()
        return 2
    spark = build_session(args.master, shuffle_partitions=200)
    result = getattr(jobs, args.job)(spark, args.tables)
    result.write.mode("errorifexists").parquet(f"{args.output.rstrip('/')}/{args.job}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
