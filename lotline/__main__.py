"""Command line: run one job over a folder of landed tables and write its rows.

    python -m lotline list
    python -m lotline build TABLES_DIR SNAPSHOT_DIR [--set-aside DIR]
    python -m lotline run JOB TABLES_DIR OUTPUT_DIR [--format parquet|json|csv]

Under spark-submit the cluster's session settings apply; run directly, a
local session is started. ``build`` publishes properties, owners and map_dots
to SNAPSHOT_DIR after the row-count gates pass and prints the counts read back.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from lotline.plans import jobs
from lotline.plans.build import RollBuild
from lotline.plans.publish import write_snapshot


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("lotline")
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lotline", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    b = sub.add_parser("build", help="build and publish the three tables")
    b.add_argument("tables_dir")
    b.add_argument("snapshot_dir")
    b.add_argument("--set-aside", metavar="DIR", help="write bad raw rows to this new folder and build without them")
    r = sub.add_parser("run", help="run one job and write its rows")
    r.add_argument("job", choices=job_names())
    r.add_argument("tables_dir")
    r.add_argument("output_dir")
    r.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = _session()
    if args.command == "build":
        build = RollBuild(spark, args.tables_dir, set_aside=args.set_aside)
        build.check_gates()
        build.warn_on_coverage()
        tables = {"properties": build.properties, "owners": build.owners, "map_dots": build.map_dots}
        for row in write_snapshot(tables, args.snapshot_dir).collect():
            print(f"{row['table_name']}\t{row['row_count']}")
        return 0
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output_dir)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
