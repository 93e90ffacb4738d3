"""Run one named query over a tables folder and write its result.

    python -m capcast list
    python -m capcast <query> <tables_dir> <output_dir> [--format parquet|csv]
"""

from __future__ import annotations

import argparse
import sys

from capcast.plans.registry import QUERIES
from capcast.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="capcast")
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    if args.query == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.tables_dir or not args.output_dir:
        parser.error("give a known query, a tables folder and an output folder")
    spark = build_session(args.master) if args.master else build_session()
    df = QUERIES[args.query](spark, args.tables_dir)
    writer = df.write.mode("overwrite")
    (writer.option("header", True).csv if args.format == "csv" else writer.parquet)(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
