"""Command-line runner: ``python -m gridspread JOB ROOT [--out PATH] [--show N]``.

Runs one job over the landed tables under ROOT.  With ``--out`` the result
is written there as Parquet (the folder must not exist yet); otherwise the
first rows are printed.  ``--list`` names every job.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from gridspread.jobs.registry import JOBS

    parser = argparse.ArgumentParser(prog="python -m gridspread", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; use --list")

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"gridspread-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
