"""Run one job from the command line.

    python -m payscope --list
    python -m payscope currency_performance /data/tables            # show rows
    python -m payscope merchant_performance /data/tables /out/mp    # write Parquet
    python -m payscope --gate validate_payments /data/tables        # fail on any violation

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import payscope.jobs
from payscope.operators.quality import gate
from payscope.session import build_session


def available_jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` function in ``payscope.jobs``."""
    jobs = {}
    for info in pkgutil.iter_modules(payscope.jobs.__path__):
        if info.name == "common":
            continue
        module = importlib.import_module(f"payscope.jobs.{info.name}")
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?", help="Parquet folder to create")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without output")
    parser.add_argument("--gate", action="store_true",
                        help="fail, naming the failed rules, unless the job's checks all pass")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    spark = build_session(app_name=f"payscope-{args.job}")
    df = jobs[args.job](spark, args.tables_dir)
    if args.gate:
        gate(df, args.job)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
