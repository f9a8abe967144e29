"""Command-line entry for the batch jobs, for ``spark-submit`` or ``python -m revlake.cli``.

    spark-submit revlake/cli.py etl --source <tables folder> --lake <lake folder>
    spark-submit revlake/cli.py report --lake <lake folder> --out <report folder>
    spark-submit revlake/cli.py full-run --source ... --lake ... --out ...
    spark-submit revlake/cli.py incremental --snapshot <current snapshot> --changes <feed> --into <snapshots root>

Each command prints its manifest. The session comes from the submit
configuration; on a cluster, ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="revlake", description="Order and revenue analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="land, validate, build and publish the marts")
    etl.add_argument("--source", required=True, help="folder of <table>.parquet source datasets")
    etl.add_argument("--lake", required=True, help="lake base folder")
    etl.add_argument("--fail-on", nargs="*", default=[], help="checks whose findings stop the job")
    rep = sub.add_parser("report", help="publish CSV, JSON and HTML from stored marts")
    rep.add_argument("--lake", required=True)
    rep.add_argument("--out", required=True, help="report folder")
    full = sub.add_parser("full-run", help="etl, then report")
    full.add_argument("--source", required=True)
    full.add_argument("--lake", required=True)
    full.add_argument("--out", required=True)
    full.add_argument("--fail-on", nargs="*", default=[])
    inc = sub.add_parser("incremental", help="upsert header changes into a new snapshot")
    inc.add_argument("--snapshot", required=True, help="current header snapshot (Parquet)")
    inc.add_argument("--changes", required=True, help="header change feed (Parquet)")
    inc.add_argument("--into", required=True, help="snapshots root; a new v=NNNNNN folder is written")
    inc.add_argument("--cutoff", help="ISO timestamp; default: greatest stored modified_at")
    inc.add_argument("--lookback-hours", type=float, default=0.0)
    inc.add_argument("--unique", action="store_true",
                     help="the stored input is an earlier snapshot (one row per order), so untouched "
                          "orders are copied without de-duplication")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"revlake-{args.command}").getOrCreate()
    from revlake.plans import etl, incremental, reports
    from revlake.schema import SOURCE_TABLES
    from revlake.sources.tables import Tables

    now = dt.datetime.now().replace(microsecond=0)
    severities = {c: "fail" for c in getattr(args, "fail_on", [])}
    if args.command == "etl":
        out = etl.etl_job(spark, Tables(spark, args.source).many(SOURCE_TABLES), args.lake, severities)
    elif args.command == "report":
        out = reports.report_job(spark, args.lake, args.out, now)
    elif args.command == "full-run":
        out = etl.full_run(spark, Tables(spark, args.source).many(SOURCE_TABLES), args.lake, args.out, now,
                           severities)
    else:
        cutoff = dt.datetime.fromisoformat(args.cutoff) if args.cutoff else None
        result = incremental.incremental_load(
            spark, spark.read.parquet(args.snapshot), spark.read.parquet(args.changes), args.into, cutoff,
            dt.timedelta(hours=args.lookback_hours), stored_unique=args.unique)
        out = spark.createDataFrame([(result.path, result.rows, result.next_cutoff)],
                                    "path string, rows bigint, next_cutoff timestamp_ntz")
    out.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
