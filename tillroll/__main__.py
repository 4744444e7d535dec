"""Command line: run a job on raw log files or a lines table.

    spark-submit --py-files tillroll.zip tillroll/__main__.py hourly-report <logs> <out>
    python -m tillroll top-stores-report <handover-folder> <out>
    python -m tillroll top-stores-report --from-log <logs> <out>
    python -m tillroll revenue-export <logs> <out> [--skip-bad] [--overwrite] [--files 4]
    python -m tillroll enrich <logs> <out.csv>
    python -m tillroll ingest <logs> <table>
    python -m tillroll upsert-store-revenue <logs> <table>

``<logs>`` is a folder of raw tab-separated files, or a Parquet table of ``file_name, line_no, received_at,
line`` with ``--lines-parquet``. Strict jobs stop on the first malformed line unless ``--skip-bad`` is given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import ingest, reports
from tillroll.sources.handover import read_store_revenue
from tillroll.sources.lines import read_log_files


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.lines_parquet:
        return spark.read.parquet(args.source)
    # Only ingest keeps line identity; the other jobs read large files split across tasks.
    return read_log_files(spark, args.source, root=args.source, line_numbers=args.job == "ingest")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Retail purchase-log jobs on Spark.")
    parser.add_argument(
        "job",
        choices=["hourly-report", "revenue-export", "top-stores-report", "enrich", "ingest", "upsert-store-revenue"],
    )
    parser.add_argument("source", help="raw log folder, lines table, or handover folder")
    parser.add_argument("target", help="output folder or table")
    parser.add_argument("--lines-parquet", action="store_true", help="source is a Parquet table of lines")
    parser.add_argument("--from-log", action="store_true", help="rank stores straight from a raw log")
    parser.add_argument("--skip-bad", action="store_true", help="drop malformed lines instead of failing")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--files", type=int, default=4, help="number of output files for text exports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    on_bad = "skip" if args.skip_bad else "fail"
    mode = "overwrite" if args.overwrite else "error"
    if args.job == "hourly-report":
        reports.hourly_average_report(_lines(spark, args), args.target, on_bad=on_bad, mode=mode, n=args.files)
    elif args.job == "revenue-export":
        reports.store_revenue_export(_lines(spark, args), args.target, on_bad=on_bad, mode=mode, n=args.files)
    elif args.job == "top-stores-report":
        if args.from_log:
            reports.top_stores_report_from_log(_lines(spark, args), args.target, on_bad=on_bad, mode=mode)
        else:
            reports.top_stores_report(read_store_revenue(spark, args.source), args.target, mode=mode)
    elif args.job == "enrich":
        reports.enrich_purchases(_lines(spark, args), args.target, on_bad=on_bad, mode=mode)
    elif args.job == "ingest":
        ingest.ingest_purchase_lines(_lines(spark, args), args.target)
    elif args.job == "upsert-store-revenue":
        ingest.store_revenue_upsert(_lines(spark, args), args.target)


if __name__ == "__main__":
    main()
