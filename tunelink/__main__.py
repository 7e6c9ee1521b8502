"""Run one query from the command line.

    python -m tunelink QUERY DATA_DIR [--output PATH] [--master local[8]] [--rows 20]

QUERY is the name of a query function in ``tunelink.plans`` (for example
``share_counts_by_type``); DATA_DIR holds the stored tables. Without
``--output`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from tunelink.plans import analytics, archive, batch, streams
from tunelink.session import build_session

# Streaming versions take precedence where a query exists both ways.
PLAN_MODULES = (streams, analytics, archive, batch)


def find_query(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tunelink", description=__doc__.split("\n\n")[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    query = find_query(args.query)
    spark = build_session(args.master)
    df = query(spark, args.data_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.rows, truncate=80)


if __name__ == "__main__":
    main(sys.argv[1:])
