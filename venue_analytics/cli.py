"""Run one named query from the command line and save or show its result.

    python -m venue_analytics.cli top_businesses_by_reviews --input /data/exports
    python -m venue_analytics.cli business_dimension --input /data/exports --output /data/dim

With ``--output`` the result is written as Parquet (replacing the folder);
otherwise the first rows are printed. ``--list`` prints every query name.
"""

from __future__ import annotations

import argparse

from venue_analytics.catalog import QUERIES
from venue_analytics.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("--input", help="folder holding the exports")
    parser.add_argument("--output", help="folder to write the result to, as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return
    if args.query not in QUERIES or not args.input:
        parser.error("give a known query name and --input")
    spark = build_session(f"venue-analytics-{args.query}")
    result = QUERIES[args.query](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
