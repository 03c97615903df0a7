"""Command line: run the daily job once, or the stream until every landed file is processed.

    python -m sluice run --raw s3a://raw/sales --lake s3a://lake/sales --warehouse-table sales_wh
    python -m sluice stream --raw s3a://raw/sales --lake s3a://lake/sales
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sluice.plans.runs import DailyJob, JobConfig
from sluice.plans.days import DayTable
from sluice.sources.csvfiles import CsvDayFolders
from sluice.streaming import run_current_state


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="one daily run: ingest new day folders, publish, load")
    run.add_argument("--raw", required=True, help="root of the delivered day folders")
    run.add_argument("--lake", required=True, help="root of this dataset's tables")
    run.add_argument("--warehouse-table", required=True)
    run.add_argument("--silver-table", default=None, help="catalog name for the current-state table")
    stream = sub.add_parser("stream", help="maintain the current-state table from landed files, then stop")
    stream.add_argument("--raw", required=True)
    stream.add_argument("--lake", required=True)
    stream.add_argument("--files-per-batch", type=int, default=100)
    stream.add_argument("--extra-column", action="append", default=[], help="text column to keep, repeatable")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("sluice").getOrCreate()
    if args.command == "run":
        job = DailyJob(spark, JobConfig(root=args.lake, warehouse_table=args.warehouse_table,
                                        silver_table=args.silver_table))
        report = job.run(CsvDayFolders(spark, args.raw))
        report.show(report.count(), truncate=False)
    else:
        table = DayTable(spark, f"{args.lake}/stream_silver")
        run_current_state(spark, args.raw, table, f"{args.lake}/_stream_checkpoint",
                          extras=args.extra_column, files_per_batch=args.files_per_batch)


if __name__ == "__main__":
    main()
