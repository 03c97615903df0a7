"""Warehouse and ledger jobs: typing, creating, appending, pending days and recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import SALES
from sluice.functions.dates import batch_label
from sluice.operators.gold import curate, read_gold, write_gold
from sluice.operators.warehouse import (conform, ledger_from_markers as markers_to_ledger, loadable_days,
                                        pending_loads as pending, record_load as add_days, warehouse_type)
from sluice.plans.tables import Ledger, WarehouseTable
from sluice.session import work_dir
from sluice.sources import Snapshot

APPEND_DAY = dt.date(2025, 1, 2)


def _gold_rows(spark: SparkSession, root: str) -> DataFrame:
    return curate(Snapshot(spark, root).deliveries().transformed())


def _table_name(prefix: str, folder: str) -> str:
    return f"{prefix}_{folder.rstrip('/').rsplit('-', 1)[-1]}"


def ledger_from_markers(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows from the marker objects of earlier loads; other keys are ignored."""
    return markers_to_ledger(Snapshot(spark, root).markers)


def marker_load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per marked day: copy attempts, the last status, and whether no copy ever finished."""
    snap = Snapshot(spark, root)
    ledger = markers_to_ledger(snap.markers).select("batch_date").distinct()
    copies = snap.statements.filter(F.col("kind") == "copy").select("batch_label", "statement_seq", "status")
    per = copies.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "statement_seq").alias("last_status"),
        F.bool_or(F.col("status") == "FINISHED").alias("finished"))
    out = ledger.join(per, batch_label("batch_date") == F.col("batch_label"), "left")
    return out.select("batch_date", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status",
                      (~F.coalesce(F.col("finished"), F.lit(False))).alias("needs_reload"))


def pending_loads(spark: SparkSession, root: str) -> DataFrame:
    """Gold days not yet in the ledger, with their row counts."""
    ledger = markers_to_ledger(Snapshot(spark, root).markers)
    return pending(_gold_rows(spark, root), ledger, SALES.dataset)


def warehouse_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every gold row with whether it fits the warehouse types and, if not, the first offending column."""
    checked = conform(_gold_rows(spark, root))
    return checked.select("order_id", "sale_date", "product", "fits", "reason")


def warehouse_ensure_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Create the warehouse table from the gold schema if absent; report its columns and types."""
    location = work_dir(spark, "warehouse")
    wh = WarehouseTable(spark, table or _table_name("warehouse_sales", location), location)
    schema = _gold_rows(spark, root).schema
    wh.ensure(schema)
    wh.ensure(schema)
    cols = wh.rows().schema
    order = {c: i for i, c in enumerate(SALES.gold_columns)}
    rows = sorted(((f.name, warehouse_type(f.dataType)) for f in cols.fields), key=lambda x: order.get(x[0], 99))
    return spark.createDataFrame([(i + 1, n, t) for i, (n, t) in enumerate(rows)],
                                 "position int, column_name string, warehouse_type string")


def warehouse_append(spark: SparkSession, root: str, day: dt.date = APPEND_DAY) -> DataFrame:
    """Append one gold day to an empty warehouse table by column name and read the table back."""
    base = work_dir(spark, "append")
    gold_root = f"{base}/gold"
    write_gold(_gold_rows(spark, root).filter(F.col("sale_date") == F.lit(day)), gold_root)
    wh = WarehouseTable(spark, _table_name("warehouse_append", base), f"{base}/warehouse")
    gold = read_gold(spark, gold_root)
    wh.ensure(gold.schema)
    wh.append(gold.filter(F.col("sale_date") == F.lit(day)))
    return wh.rows().select(*SALES.gold_columns)


def _publish(spark: SparkSession, root: str, base: str) -> DataFrame:
    gold_root = f"{base}/gold"
    write_gold(_gold_rows(spark, root), gold_root)
    return read_gold(spark, gold_root)


def record_load(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after adding the pending days whose rows all fit, each once."""
    ledger = markers_to_ledger(Snapshot(spark, root).markers).select("dataset", "batch_date")
    gold = _gold_rows(spark, root)
    todo = pending(gold, ledger, SALES.dataset).select("sale_date")
    fit = loadable_days(conform(gold.join(todo, "sale_date", "left_semi")))
    return add_days(ledger, fit, SALES.dataset)


def _load_pending(spark: SparkSession, gold: DataFrame, ledger: Ledger, wh: WarehouseTable) -> list:
    """Load every gold day the ledger lacks whose rows all fit; ledger written after the load."""
    wh.ensure(gold.schema)
    done = ledger.days(SALES.dataset)
    per_day = conform(gold).groupBy("sale_date").agg(F.bool_and("fits").alias("ok")).collect()
    days = sorted(r.sale_date for r in per_day if r.ok and r.sale_date not in done)
    if days:
        wh.replace_days(gold.filter(F.col("sale_date").isin(days)))
        ledger.add(SALES.dataset, days)
    return days


def idempotent_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every pending gold day once; a second call adds nothing. Returns the rows added."""
    base = work_dir(spark, "load")
    gold = _publish(spark, root, base)
    ledger = Ledger(spark, f"{base}/ledger")
    ledger.replace(markers_to_ledger(Snapshot(spark, root).markers))
    wh = WarehouseTable(spark, _table_name("warehouse_load", base), f"{base}/warehouse")
    first = _load_pending(spark, gold, ledger, wh)
    second = _load_pending(spark, gold, ledger, wh)
    if second:
        raise RuntimeError(f"a second load added days {second}")
    return wh.rows().filter(F.col("sale_date").isin(first)).select(*SALES.gold_columns)


def _reload(gold: DataFrame, failed: set, ledger: Ledger, wh: WarehouseTable) -> list:
    """One recovery pass: take each failed day out of the ledger, reload it, and enter it again.

    Reloaded days are also logged under their own dataset name, so a second
    pass over the same statement history reloads nothing.
    """
    reloaded = ledger.days(RELOADED)
    todo = sorted(failed - reloaded)
    if not todo:
        return []
    ledger.remove(SALES.dataset, todo)
    rows = gold.filter(F.col("sale_date").isin(todo))
    per_day = conform(rows).groupBy("sale_date").agg(F.bool_and("fits").alias("ok")).collect()
    fit = sorted(r.sale_date for r in per_day if r.ok)
    if fit:
        wh.replace_days(rows.filter(F.col("sale_date").isin(fit)))
        ledger.add(SALES.dataset, fit)
        ledger.add(RELOADED, fit)
    return fit


RELOADED = f"{SALES.dataset}:reloaded"


def reload_failed_marked_days(spark: SparkSession, root: str) -> DataFrame:
    """Reload days that carry a marker although their warehouse copy never finished."""
    base = work_dir(spark, "reload")
    gold = _publish(spark, root, base)
    ledger = Ledger(spark, f"{base}/ledger")
    ledger.replace(markers_to_ledger(Snapshot(spark, root).markers))
    wh = WarehouseTable(spark, _table_name("warehouse_reload", base), f"{base}/warehouse")
    wh.ensure(gold.schema)
    needs = {r.batch_date for r in marker_load_reconcile(spark, root).filter("needs_reload").collect()}
    gold_days = {r.sale_date for r in gold.select("sale_date").distinct().collect()}
    added = _reload(gold, needs & gold_days, ledger, wh)
    again = _reload(gold, needs & gold_days, ledger, wh)
    if again:
        raise RuntimeError(f"a second recovery reloaded {again}")
    return wh.rows().filter(F.col("sale_date").isin(added)).select(*SALES.gold_columns)


def warehouse_gold_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """After a full run: per day, gold rows against warehouse rows, and a status."""
    from sluice.queries.runs import bootstrap_job

    job, _ = bootstrap_job(spark, root)
    gold = job.gold().groupBy("sale_date").agg(F.count(F.lit(1)).alias("gold_rows"))
    wh = job.warehouse.rows().groupBy("sale_date").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    out = gold.join(wh, "sale_date", "left").fillna(0, ["warehouse_rows"])
    status = (F.when(F.col("warehouse_rows") == F.col("gold_rows"), "ok")
              .when(F.col("warehouse_rows") == 0, "missing")
              .when(F.col("warehouse_rows") < F.col("gold_rows"), "partial").otherwise("duplicated"))
    return out.select("sale_date", "gold_rows", "warehouse_rows", status.alias("status"))


# -- DuckDB statements of the same results, over the snapshot tables ----------------

LEDGER_FROM_MARKERS_SQL = """
SELECT 'sales' AS dataset, batch_date, timezone('UTC', written_at) AS marked_at
FROM (SELECT *, CAST(try_strptime(regexp_extract(marker_key,
        '^markers/sales_loaded/([0-9]{2}-[0-9]{2}-[0-9]{4})\\.marker$', 1), '%d-%m-%Y') AS DATE) AS batch_date
      FROM load_markers)
WHERE batch_date IS NOT NULL
"""

MARKER_LOAD_RECONCILE_SQL = f"""
WITH ledger AS (SELECT DISTINCT batch_date FROM ({LEDGER_FROM_MARKERS_SQL})),
copies AS (
  SELECT batch_label, count(*) AS attempts, arg_max(status, statement_seq) AS last_status,
         bool_or(status = 'FINISHED') AS finished
  FROM warehouse_statements WHERE kind = 'copy' GROUP BY batch_label)
SELECT l.batch_date, coalesce(c.attempts, 0) AS attempts, c.last_status,
       NOT coalesce(c.finished, false) AS needs_reload
FROM ledger l LEFT JOIN copies c ON c.batch_label = strftime(l.batch_date, '%d-%m-%Y')
"""
