"""End-to-end runs of the job in a fresh work folder: bootstrap, incremental, recovery."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import SALES, SalesRules
from sluice.operators.merge import latest_per_key
from sluice.plans.runs import DailyJob, JobConfig
from sluice.queries.folders import arrival_plan
from sluice.session import work_dir
from sluice.sources import Snapshot
from sluice.sources.landed import Deliveries

# The stored state of the incremental scenario reaches this day.
WATERMARK_DAY = dt.date(2025, 1, 31)
UPSERT_FOLDERS = ("01-11-2024", "15-01-2025")


def new_job(spark: SparkSession, name: str, properties: tuple = (), rules: SalesRules = SALES) -> DailyJob:
    root = work_dir(spark, name)
    tag = uuid.uuid4().hex[:10]
    return DailyJob(spark, JobConfig(root=root, warehouse_table=f"{name}_warehouse_{tag}",
                                     silver_table=f"{name}_silver_{tag}", properties=properties, rules=rules))


def source_until(spark: SparkSession, root: str, until: dt.date | None = None, since: dt.date | None = None) -> Deliveries:
    snap = Snapshot(spark, root)
    full = snap.deliveries()
    if until is None and since is None:
        return full
    keep = full.batch_folders(until=until, since=since)
    return snap.deliveries(folders=keep)


def bootstrap_job(spark: SparkSession, root: str) -> tuple[DailyJob, DataFrame]:
    job = new_job(spark, "bootstrap")
    report = job.run(source_until(spark, root))
    return job, report


def bootstrap_run(spark: SparkSession, root: str) -> DataFrame:
    """First run with no tables: every batch-day folder in date order; one report row per folder."""
    snap = Snapshot(spark, root)
    job = new_job(spark, "bootstrap")
    report = job.run(snap.deliveries())
    again = job.run(snap.deliveries())
    if again.filter(F.col("action") == "ingest").count():
        raise RuntimeError("a second run found new folders")
    return _with_listing(spark, root, report)


def declared_schema_run(spark: SparkSession, root: str) -> DataFrame:
    """The current state after a first run with declared types: a whole number as key, measures as double, all else as delivered."""
    job = new_job(spark, "declared", rules=replace(SALES, infer=False))
    job.run(Snapshot(spark, root, job.rules).deliveries())
    table, late = job.silver.read(), ["promo_code", "sales_channel"]
    table = table.withColumns({c: F.lit(None).cast("string") for c in late if c not in table.columns})
    return table.select("order_id", "customer_id", "product", "category", "quantity", "price", "total", "discount_percent",
                        "order_date", "ship_date", "sale_date", "final_price", *late)


def _with_listing(spark: SparkSession, root: str, report: DataFrame) -> DataFrame:
    """Report rows for every listed folder, also folders that only hold header lines or no lines."""
    from sluice.operators.batches import manifest

    listed = manifest(Snapshot(spark, root).files)
    return listed.join(report.drop("batch_date"), "folder", "left").select(
        "folder", "batch_date", F.coalesce("action", F.when(F.col("batch_date").isNull(), "invalid")
                                           .otherwise("ingest")).alias("action"), "data_lines", "loaded")


def incremental_run(spark: SparkSession, root: str, until: dt.date = WATERMARK_DAY) -> DataFrame:
    """Bootstrap over folders up to ``until``, then one run with everything present."""
    job = new_job(spark, "incremental")
    job.run(source_until(spark, root, until=until))
    report = job.run(Snapshot(spark, root).deliveries())
    return _with_listing(spark, root, report)


def upsert_or_create(spark: SparkSession, root: str, folders: tuple[str, ...] = UPSERT_FOLDERS) -> DataFrame:
    """Create the stored table from the first batch, then evolve it and merge the second."""
    d = Snapshot(spark, root).deliveries()
    job = new_job(spark, "upsert", properties=(("format-version", "2"), ("write.merge.mode", "merge-on-read")))
    for folder in folders:
        job.upsert(d.transformed([folder]).drop("folder", "file_name", "line_no"))
    table = job.silver.read()
    if "promo_code" not in table.columns:
        table = table.withColumn("promo_code", F.lit(None).cast("string"))
    return table.select("order_id", "customer_id", "total", "sale_date", "final_price", "promo_code")


def two_config_isolation(spark: SparkSession, root: str, split: dt.date = WATERMARK_DAY) -> DataFrame:
    """Two datasets with their own tables in one session; each equals running it alone."""
    a = new_job(spark, "config_a")
    b = new_job(spark, "config_b")
    a.run(source_until(spark, root, until=split))
    b.run(source_until(spark, root, since=split + dt.timedelta(days=1)))
    out = []
    for name, job in (("A", a), ("B", b)):
        silver = job.silver.read()
        out.append((name, silver.count() if silver is not None else 0, job.gold().count(),
                    len(job.ledger.days(SALES.dataset))))
    return spark.createDataFrame(out, "config string, silver_rows bigint, gold_rows bigint, ledger_days bigint")


def daily_runs_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The current state after every scheduled daily run, each seeing only files landed before it.

    Which run ingests which folder, and with which files, follows from the
    landing times alone (see ``folders.arrival_plan``); the ingested rows are
    then merged once, which equals merging them run by run in date order.
    """
    _, plan = arrival_plan(spark, root)
    read = plan.filter("read").select("folder", "file_name")
    rows = Snapshot(spark, root).deliveries().transformed()
    # One row per file: sent to every task, so that the rows are shuffled by order alone.
    kept = rows.join(F.broadcast(read), ["folder", "file_name"], "left_semi")
    state = latest_per_key(kept, "order_id", ("sale_date",), ("file_path", "line_no"))
    return state.select("order_id", "customer_id", "product", "category", "quantity", "price", "total",
                        "discount_percent", "order_date", "ship_date", "sale_date", "final_price", "file_name")


def upsert_touched_days(spark: SparkSession, root: str) -> DataFrame:
    """Merge the latest day into the stored current state; per stored day, what the merge replaced and wrote."""
    d, day = Snapshot(spark, root).deliveries(), SALES.batch_column
    newest = max(r.batch_date for r in d.folder_info() if r.batch_date is not None)
    last = d.batch_folders(since=newest)
    job = new_job(spark, "touched_days")
    for folders in (d.batch_folders(until=newest - dt.timedelta(days=1)), last):
        replaced = job.upsert(d.transformed(folders).drop("folder", "file_name", "line_no"))
    versions = job.silver.versions()
    before, after = (job.silver.state(v)["days"] for v in versions[-2:])
    rows = lambda version, name: job.silver.read(version).groupBy(day).agg(F.count("*").alias(name))
    folders = sorted({*before, *after})
    days = [(dt.date.fromisoformat(f.partition("=")[2]), replaced.get(f, 0), before.get(f) != after.get(f)) for f in folders]
    report = spark.createDataFrame(days, f"{day} date, replaced bigint, touched boolean")
    report = report.join(rows(versions[-2], "rows_before"), day, "left").join(rows(versions[-1], "rows_after"), day, "left").fillna(0)
    return report.select(day, "rows_before", "replaced", "rows_after", "touched")


def late_file_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Run the job on the files that its daily runs saw, then bring in those that came too late; one row per late line."""
    snap, job = Snapshot(spark, root), new_job(spark, "backfill")
    full = snap.deliveries()
    _, plan = arrival_plan(spark, root)
    seen = plan.filter("read").select("folder", "file_name")
    job.run(snap.deliveries(files=seen))
    found = job.backfill(full)
    return found.select(F.concat_ws("/", "folder", "file_name").alias("path"), "line_no", "order_id", "sale_date", "outcome")
