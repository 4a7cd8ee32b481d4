"""Command line: run a job or a named query.

    python -m riskframe etl      --source DIR --root DIR [--as-of TIME] [--format csv]
    python -m riskframe report   --root DIR
    python -m riskframe refresh  --source DIR --root DIR [--as-of TIME] [--format csv]
    python -m riskframe layout   --root DIR
    python -m riskframe stream   --source DIR --root DIR [--as-of TIME]
    python -m riskframe query NAME --source DIR [--output DIR]

``etl`` loads, curates and validates into ``--root``; ``report`` writes a
bundle from the curated tables there; ``refresh`` does both; ``layout``
rewrites the curated tables partitioned by month; ``stream`` consumes new
raw incident files into the monthly measure table.  ``query`` runs one
named query and prints it, or writes it as Parquet with ``--output``.
Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import sys

from riskframe import catalog
from riskframe.plans import etl, publish
from riskframe.plans import report as report_plan
from riskframe.session import build_session, run_as_of
from riskframe.streaming import refresh


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m riskframe")
    parser.add_argument("command", choices=["etl", "report", "refresh", "layout", "stream",
                                            "query"])
    parser.add_argument("name", nargs="?", help="query name, for the query command")
    parser.add_argument("--source", help="folder of raw exports")
    parser.add_argument("--root", help="job folder for staging, curated and report tables")
    parser.add_argument("--as-of", help="snapshot time, e.g. 2025-01-01T00:00:00")
    parser.add_argument("--output", help="write a query result here as Parquet")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"],
                        help="format of the raw exports for etl and refresh")
    parser.add_argument("--master", help="Spark master when not run under spark-submit")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    as_of = run_as_of(spark, args.as_of)
    paths = etl.JobPaths(args.root.rstrip("/")) if args.root else None
    if args.command in ("etl", "refresh", "stream") and not (args.source and paths):
        raise SystemExit(f"{args.command} needs --source and --root")
    if args.command in ("report", "layout") and paths is None:
        raise SystemExit(f"{args.command} needs --root")
    if args.command == "etl":
        result = etl.etl_run(spark, args.source, paths, as_of, fmt=args.format)
    elif args.command == "report":
        result = report_plan.report_run(spark, etl.read_curated(spark, paths),
                                        f"{paths.root}/reports")
    elif args.command == "refresh":
        result = report_plan.full_refresh_run(spark, args.source, paths, as_of, fmt=args.format)
    elif args.command == "layout":
        result = publish.table_layout(spark, etl.read_curated(spark, paths), paths.root)
    elif args.command == "stream":
        result = refresh.refresh_measures(spark, args.source, f"{paths.root}/stream", as_of)
    else:
        if not (args.name and args.source) or not hasattr(catalog, args.name):
            raise SystemExit("query needs a known NAME and --source")
        result = getattr(catalog, args.name)(spark, args.source)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
            return 0
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
