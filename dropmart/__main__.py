"""Command line for the batch jobs, for ``spark-submit`` or ``python -m dropmart``.

    python -m dropmart load     EXPORT TARGET    # six normalized tables
    python -m dropmart build    LOADED TARGET    # both marts from a loaded-data folder
    python -m dropmart refresh  EXPORT TARGET    # tables, then marts, safe to rerun
    python -m dropmart incremental BATCH STATE [--init LOADED]

Each command prints the row counts it read back from storage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dropmart import session
from dropmart.plans import incremental, jobs
from dropmart.sources.export import read_export
from dropmart.sources.tables import read_loaded


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dropmart", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name, source in (("load", "export"), ("build", "loaded"), ("refresh", "export")):
        command = commands.add_parser(name)
        command.add_argument(source, help="input folder")
        command.add_argument("target", help="folder the tables are written to")
    command = commands.add_parser("incremental")
    command.add_argument("batch", help="export batch folder")
    command.add_argument("state", help="state folder holding the tables and the daily store mart")
    command.add_argument("--init", metavar="LOADED", help="first store this loaded-data folder as the state")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or session.configured(SparkSession.builder.appName(f"dropmart-{args.command}")).getOrCreate()
    if args.command == "load":
        result = jobs.load_normalized(spark, args.export, args.target)
    elif args.command == "build":
        result = jobs.build_marts(spark, read_loaded(spark, args.loaded), args.target)
    elif args.command == "refresh":
        result = jobs.refresh_end_to_end(spark, args.export, args.target)
    else:
        if args.init:
            incremental.initialize_state(spark, read_loaded(spark, args.init), args.state)
        refreshed = incremental.refresh_incremental(spark, args.state, read_export(spark, args.batch))
        result = refreshed.groupBy().count().withColumnRenamed("count", "mart_orders_rows")
    result.show(truncate=False)


if __name__ == "__main__":
    main()
