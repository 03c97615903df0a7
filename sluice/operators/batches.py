"""Batch manifests, the watermark and the choice of folders to read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.config import SALES, SalesRules
from sluice.functions.dates import parse_batch_date


def manifest(listing: DataFrame, rules: SalesRules = SALES, folder: str = "folder") -> DataFrame:
    """Distinct top-level folders of a listing with their parsed day: (folder, batch_date)."""
    return listing.select(F.col(folder).alias("folder")).distinct().select(
        "folder", parse_batch_date("folder", rules).alias("batch_date"))


def listing_from_store(spark, root: str) -> DataFrame:
    """List the files one level below a store root: (path, folder, file_name).

    One scan of file paths by Spark; zero-byte files are not listed and an
    empty or missing root gives no rows.
    """
    from sluice.plans.store import path_exists

    schema = "path string, folder string, file_name string"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    try:
        files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*").select("path")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    parts = F.split("path", "/")
    folder, name = F.element_at(parts, -2), F.element_at(parts, -1)
    return files.select(F.concat_ws("/", folder, name).alias("path"), folder.alias("folder"), name.alias("file_name"))


def classify_batches(batches: DataFrame, watermark: dt.date | None) -> DataFrame:
    """Action per folder against the watermark, comparing dates, never folder text.

    invalid: the name is not a day. With no watermark every day is ingested;
    otherwise later days are ingested, the watermark day is republished and
    earlier days are skipped.
    """
    d = F.col("batch_date")
    if watermark is None:
        action = F.when(d.isNull(), "invalid").otherwise("ingest")
    else:
        w = F.lit(watermark).cast("date")
        action = (F.when(d.isNull(), "invalid").when(d > w, "ingest")
                  .when(d == w, "republish").otherwise("skip"))
    return batches.select("folder", "batch_date", action.alias("action"))


def watermark(table: DataFrame | None, column: str = "sale_date") -> DataFrame:
    """One row: the greatest value of ``column`` (NULL for an empty or absent table)."""
    if table is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([(None,)], "max_date date")
    return table.agg(F.max(column).cast("date").alias("max_date"))
