"""Command line for the platform's scheduled jobs, for ``spark-submit strata/cli.py <job> ...``.

    bronze-to-silver --bronze s3a://bronze/customer/ --silver s3a://silver/customer/ [--lenient]
    silver-to-gold   --silver ... --gold ... [--gated] [--warehouse-table T --warehouse-format F --warehouse TRUE]
    sync             --source ... --destination ... [--since 2024-01-01] [--until 2024-01-31]
    copy             --source ... --destination ... [--format csv]

The session (cluster, store credentials, ``spark.checkpoint.dir``) comes from
spark-submit; the jobs set no Spark options of their own.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from strata.plans import customer_events as ce
from strata.sources import files, sync


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("bronze-to-silver")
    b.add_argument("--bronze", required=True)
    b.add_argument("--silver", required=True)
    b.add_argument("--lenient", action="store_true", help="unreadable amounts and dates become NULL")
    g = sub.add_parser("silver-to-gold")
    g.add_argument("--silver", required=True)
    g.add_argument("--gold", required=True)
    g.add_argument("--gated", action="store_true", help="require silver's completion marker")
    g.add_argument("--warehouse-table")
    g.add_argument("--warehouse-format", default="parquet")
    g.add_argument("--warehouse", default="false", help="append to the warehouse when 'true' (any case)")
    s = sub.add_parser("sync")
    s.add_argument("--source", required=True)
    s.add_argument("--destination", required=True)
    s.add_argument("--since")
    s.add_argument("--until")
    c = sub.add_parser("copy")
    c.add_argument("--source", required=True)
    c.add_argument("--destination", required=True)
    c.add_argument("--format", default="csv")
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    if args.job == "bronze-to-silver":
        ce.bronze_to_silver(spark, args.bronze, args.silver, on_error="null" if args.lenient else "fail")
    elif args.job == "silver-to-gold":
        ce.silver_to_gold(spark, args.silver, args.gold, warehouse_table=args.warehouse_table,
                          warehouse_setting=args.warehouse, warehouse_format=args.warehouse_format,
                          gated=args.gated)
    elif args.job == "sync":
        report = sync.incremental_sync(spark, args.source, args.destination, schema=ce.silver_schema(spark, args.source),
                                       since=args.since, until=args.until)
        for row in report.orderBy("event_date").collect():
            print(json.dumps(row.asDict(), default=str))
    elif args.job == "copy":
        files.dataset_copy(spark, args.source, args.destination, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
