"""Rows are shuffled only where a key needs it, whatever the number of folders, files and headers."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from sluice.functions.measures import is_number, parse_double
from sluice.operators.merge import latest_per_key
from sluice.plans.tables import OPEN_DAYS, WarehouseTable
from sluice.sources import Snapshot
from tests.helpers import lines_frame

# Made-up deliveries for the test.
HEADER = "order_id,customer_id,product,category,quantity,price,total,discount_percent,discount_amount,order_date,ship_date"
TEXT = f"{HEADER}\n1,C,P,K,1,1,10,0,0,2025-01-01,\n2,C,P,K,1,1,7,0,0,2025-01-01,"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_of_a_snapshot_are_not_shuffled_to_find_copies(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    text = HEADER + "".join(f"\n{i},C,P,K,1,1,10,0,0,2025-01-01," for i in range(cores))
    lines = lines_frame(spark, {("01-01-2025", "a.csv"): text})
    lines.write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/delivery_lines.parquet")
    source = Snapshot(spark, scratch).deliveries()
    assert "Exchange" not in _plan(source.lines)
    assert source.transformed().count() == cores


def test_the_latest_row_is_found_with_one_sort(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (None, 1, "c"), (None, 1, "c")], "order_id long, sale_date int, v string")
    latest = latest_per_key(rows)
    assert _plan(latest).count("Sort [") == 1
    assert sorted(r.v for r in latest.collect()) == ["b", "c", "c"]


def test_numbers_are_told_as_by_a_cast(spark):
    texts = ["1", " 1.5 ", "-2e-3", "+.5", "1e+5", "NaN", "nan", "Infinity", "-inf", "1d", "0x1p-3", "", " ", "-", "Iron Lamp", "2025-01-02",
             "1-2", "n/a", "1,234.50", "$12.50", "\t7", "SAVE10", "e5", "infinite", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", F.coalesce(is_number(F.col("t")), F.lit(False)).alias("told"), parse_double(F.col("t")).isNotNull().alias("cast")).collect()
    assert [(r.t, r.told) for r in got] == [(r.t, r.cast) for r in got]


def test_days_are_loaded_without_sorting_the_rows_of_a_task(spark, scratch, monkeypatch):
    table, plans, select = WarehouseTable(spark, f"loaded_{uuid.uuid4().hex[:10]}", f"{scratch}/warehouse"), [], WarehouseTable._select

    def explained(self, gold):
        select(self, gold).createOrReplaceTempView("days_to_load")
        plans.append(spark.sql(f"EXPLAIN INSERT OVERWRITE {self.name} SELECT * FROM days_to_load").first()[0])
        return select(self, gold)

    monkeypatch.setattr(WarehouseTable, "_select", explained)
    # More days than a task keeps open, met in turns; one row has no key, another no day.
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(OPEN_DAYS + 8)]
    rows = [(i, f"{i}", day) for i in range(3) for day in days] + [(None, None, days[0]), (7, "no day", None)]
    gold = spark.createDataFrame(rows, "order_id bigint, customer_id string, sale_date date").coalesce(1)
    table.ensure(gold.schema)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table.replace_days(gold)
    table.replace_days(gold.where(F.col("sale_date") == days[1]).limit(2))
    assert "WriteFiles" in plans[0] and "Sort [" not in plans[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    left = [r for r in rows if r != (2, "2", days[1])]
    assert sorted(map(repr, map(tuple, table.rows().collect()))) == sorted(map(repr, left))
