"""Command line: ``python -m riverbed <job> <table folder> [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from riverbed.registry import JOBS
from riverbed.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="riverbed")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
