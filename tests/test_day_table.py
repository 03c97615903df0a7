"""The current-state table stored by day: what a merge writes, and what it leaves alone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.plans import days
from sluice.plans.days import DayTable

SCHEMA = "order_id long, total double, sale_date date, file_path string"


def day(n):
    return dt.date(2025, 1, n)


def stored(table):
    return sorted(((r.order_id or 0, r.total, r.sale_date.day) for r in table.read().collect()))


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}


@pytest.fixture
def table(spark, scratch):
    table = DayTable(spark, f"{scratch}/state")
    rows = [(1, 1.0, day(1), "a"), (2, 2.0, day(1), "a"), (3, 3.0, day(2), "b"), (None, 4.0, day(2), "b"), (5, 5.0, day(3), "c")]
    table.merge(spark.createDataFrame(rows, SCHEMA), "order_id")
    return table


def test_untouched_days_keep_their_files(spark, table):
    before = files(table.root)
    replaced = table.merge(spark.createDataFrame([(1, 10.0, day(4), "d"), (None, 11.0, day(4), "d"), (7, 7.0, day(4), "d")], SCHEMA), "order_id")
    assert replaced == {"sale_date=2025-01-01": 1}
    assert stored(table) == [(0, 4.0, 2), (0, 11.0, 4), (1, 10.0, 4), (2, 2.0, 1), (3, 3.0, 2), (5, 5.0, 3), (7, 7.0, 4)]
    assert before.items() <= files(table.root).items()
    state = table.state()["days"]
    assert state == {"sale_date=2025-01-01": 2, "sale_date=2025-01-02": 1, "sale_date=2025-01-03": 1, "sale_date=2025-01-04": 2}
    assert table.read(1).count() == 5


def test_a_day_may_lose_its_last_row(spark, table):
    table.merge(spark.createDataFrame([(5, 50.0, day(4), "d")], SCHEMA), "order_id")
    assert table.days() == ["2025-01-01", "2025-01-02", "2025-01-04"]


def test_older_rows_never_replace_newer_ones(spark, table):
    replaced = table.merge(spark.createDataFrame([(3, 0.5, day(1), "z"), (9, 9.0, day(1), "z"), (5, 6.0, day(3), "d"), (2, 0.1, day(1), "0")], SCHEMA), "order_id")
    assert replaced == {"sale_date=2025-01-03": 1}
    assert stored(table) == [(0, 4.0, 2), (1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 2), (5, 6.0, 3), (9, 9.0, 1)]


def test_a_failed_write_changes_nothing(spark, table, monkeypatch):
    before = stored(table)
    broken = spark.createDataFrame([(1, 10.0, day(4), "d")], SCHEMA)

    def fail(*_):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as patch:
        patch.setattr(days, "publish_text", fail)
        with pytest.raises(OSError):
            table.merge(broken, "order_id")
    assert stored(table) == before
    table.merge(broken, "order_id")
    assert stored(table)[1] == (1, 10.0, 4)


def test_new_columns_and_the_catalog(spark, table):
    table.name, table.properties = "day_table_test", {"team": "sales"}
    rows = spark.createDataFrame([(1, 10.0, day(4), "d", 5)], SCHEMA + ", code int")
    table.merge(rows, "order_id", epoch=3)
    table.merge(rows.withColumn("total", F.lit(0.0)), "order_id", epoch=3)
    named = spark.table("day_table_test").where("sale_date > date'2025-01-02'")
    assert sorted((r.order_id, r.total, r.code) for r in named.collect()) == [(1, 10.0, "5"), (5, 5.0, None)]
    table.add_columns(["code", "channel"])
    assert table.read().columns[-2:] == ["code", "channel"] and table.read().count() == 5
    spark.sql("DROP TABLE day_table_test")
