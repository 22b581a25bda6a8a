"""Run one job from the command line.

    python -m fraudlens <job> <warehouse folder> [--out PATH] [--format parquet|csv|json] [--show N]

Without --out, the first rows are shown; with --out, the result is written to a new
folder (it must not exist yet). `python -m fraudlens --list` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fraudlens import jobs
from fraudlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fraudlens", description="Run a fraudlens job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. customer_watchlist")
    parser.add_argument("root", nargs="?", help="folder holding the warehouse tables")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing warehouse folder; see --list")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
