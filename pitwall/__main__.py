"""Run one job from the command line.

    python -m pitwall JOB ROOT [--into TABLE] [--out PATH] [--show N] [--master URL]

JOB is a name from `pitwall.plans.catalog.JOBS` (`--list` prints them), ROOT
the folder holding the landed tables. The result is written as Parquet to
PATH (which must not exist yet) or, with `--show`, its first N rows are
printed, reports in their order of presentation. Jobs that land tables or write the lake keep them in TABLE from run to
run; a rerun replaces only the seasons or months it writes.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitwall.plans.catalog import JOBS, ORDERS
from pitwall.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="pitwall", description="Run a pitwall job over landed tables.")
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--into", help="folder of the table that the job lands rows in, kept between runs")
    p.add_argument("--show", type=int, default=0, help="print the first N rows")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.job or not args.root or args.job not in JOBS:
        p.error("give a job from --list and the landed-table folder")
    job, target = JOBS[args.job], {"landed_path": args.into} if args.into else {}
    if not target.keys() <= inspect.signature(job).parameters.keys():
        p.error(f"{args.job} lands no table, so it takes no --into")
    spark = build_session(args.master, f"pitwall-{args.job}")
    df = job(spark, args.root, **target)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        shown = ORDERS[args.job](df) if args.job in ORDERS else df
        shown.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
