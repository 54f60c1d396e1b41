"""Run one batch job: python -m metrogrid <job> <folder> <output> [threshold]."""

from __future__ import annotations

import argparse

from metrogrid.plans import jobs
from metrogrid.session import build_session

JOBS = sorted(n for n in dir(jobs) if not n.startswith(("_", "run_")) and n != "write_result"
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main() -> None:
    parser = argparse.ArgumentParser(prog="metrogrid", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--threshold", type=int, help="popular_places: count to exceed")
    args = parser.parse_args()
    spark = build_session()
    kwargs = {"threshold": args.threshold} if args.threshold is not None else {}
    jobs.write_result(getattr(jobs, args.job)(spark, args.folder, **kwargs), args.output)
    spark.stop()


if __name__ == "__main__":
    main()
