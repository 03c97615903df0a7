"""One check per decision on the job's semantics."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import batch_label, clamp, marker_key, parse_batch_date, parse_marker_key
from sluice.operators.batches import classify_batches, listing_from_store
from sluice.operators.gold import read_gold, write_gold
from sluice.operators.warehouse import conform, warehouse_type
from sluice.plans.tables import Ledger

class _KilledLedger(Ledger):
    """Stands for a run killed right before its ledger write."""

    def add(self, dataset, days):
        raise RuntimeError("killed before the ledger write")


# Every row in this module is made up for the test; some are deliberately corrupted.
HEADER = "order_id,customer_id,product,category,quantity,price,total,discount_percent,discount_amount,order_date,ship_date"


def test_actions_compare_dates_not_text(spark):
    folders = spark.createDataFrame([("20-01-2025",), ("05-02-2025",), ("01-03-2025",), ("tmp",), ("31-02-2025",),
                                     ("1-2-2025",)], "folder string").select(
        "folder", parse_batch_date("folder").alias("batch_date"))
    got = {r.folder: (r.batch_date, r.action) for r in classify_batches(folders, dt.date(2025, 2, 5)).collect()}
    assert got == {"20-01-2025": (dt.date(2025, 1, 20), "skip"), "05-02-2025": (dt.date(2025, 2, 5), "republish"),
                   "01-03-2025": (dt.date(2025, 3, 1), "ingest"), "tmp": (None, "invalid"),
                   "31-02-2025": (None, "invalid"), "1-2-2025": (dt.date(2025, 2, 1), "skip")}
    none = {r.folder: r.action for r in classify_batches(folders, None).collect()}
    assert none["20-01-2025"] == "ingest" and none["tmp"] == "invalid"


def test_labels_round_trip(spark):
    df = spark.createDataFrame([("7-3-2025",)], "folder string").select(parse_batch_date("folder").alias("d"))
    row = df.select(batch_label("d").alias("l"), marker_key("d").alias("k")).first()
    assert row.l == "07-03-2025" and row.k == "markers/sales_loaded/07-03-2025.marker"
    back = spark.createDataFrame([(row.k,), ("markers/sales_loaded/README.txt",)], "k string").select(
        parse_marker_key("k").alias("d")).collect()
    assert [r.d for r in back] == [dt.date(2025, 3, 7), None]


def test_discount_clamp(spark):
    vals = spark.createDataFrame([(0.0,), (1.0,), (15.0,), (float("nan"),), (None,), (-0.5,)], "v double")
    assert [r.c for r in vals.select(clamp(F.col("v")).alias("c")).collect()] == [0.0, 1.0, 1.0, 1.0, None, 0.0]


def test_gold_root_reads_back_dates_and_one_day_can_be_emptied(spark, scratch):
    df = spark.createDataFrame([(1, "c", "p", "k", 1.0, 1.0, 1.0, "2025-01-01", dt.date(2025, 1, 1)),
                                (2, "c", "p", "k", 1.0, 1.0, 1.0, "2025-01-01", dt.date(2025, 1, 2))],
                               "order_id bigint, customer_id string, product string, category string, "
                               "quantity double, price double, total double, order_date string, sale_date date")
    root = f"{scratch}/gold"
    write_gold(df, root)
    assert spark.read.parquet(root).schema["sale_date"].dataType == T.DateType()
    write_gold(df.limit(0), root, dt.date(2025, 1, 2))
    assert [r.order_id for r in read_gold(spark, root).collect()] == [1]


def test_warehouse_types_dispatch_on_the_class(spark):
    assert warehouse_type(T.IntegerType()) == "INT"
    assert warehouse_type(T.LongType()) == "BIGINT"
    assert warehouse_type(T.DecimalType(10, 2)) == "DECIMAL(18,2)"
    assert warehouse_type(T.ArrayType(T.StringType())) == "VARCHAR(255)"
    rows = spark.createDataFrame([(1, "x" * 255), (2, "é" * 256)], "order_id bigint, product string")
    got = {r.order_id: (r.fits, r.reason) for r in conform(rows).collect()}
    assert got == {1: (True, None), 2: (False, "product")}


def test_empty_store_lists_no_folders(spark, scratch):
    assert listing_from_store(spark, f"{scratch}/nothing").count() == 0
    os.makedirs(f"{scratch}/empty")
    assert listing_from_store(spark, f"{scratch}/empty").count() == 0


def test_a_version_that_died_before_committing_is_replaced(spark, scratch):
    from sluice.plans.tables import VersionedTable

    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.createDataFrame([(1,)], "x int"))
    # A half-written next version: files but no _SUCCESS marker.
    os.makedirs(f"{scratch}/t/v00000002")
    with open(f"{scratch}/t/v00000002/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet")
    assert table.versions() == [1]
    table.write(spark.createDataFrame([(2,)], "x int"))
    assert table.versions() == [1, 2]
    assert [r.x for r in table.read().collect()] == [2]
