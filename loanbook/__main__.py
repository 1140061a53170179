"""Run one report from the command line.

    python -m loanbook REPORT BASE [--out PATH] [--master local[8]]

``BASE`` is the folder holding ``<table>.parquet`` for the six source
tables.  Without ``--out`` the first rows are printed; with it the report is
written as Parquet to ``PATH`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from loanbook import reports
from loanbook.session import build_session


def available() -> list[str]:
    return sorted(n for n, f in vars(reports).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == reports.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loanbook", description="Run a loan-book report.")
    parser.add_argument("report", choices=available())
    parser.add_argument("base", help="folder with the source tables")
    parser.add_argument("--out", help="write the report as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app=f"loanbook-{args.report}")
    df = getattr(reports, args.report)(spark, args.base)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
