"""Physical plans: cleaning stays in one stage, filters reach the scan, nothing runs in Python."""

import datetime as dt

from sluice.operators.gold import rows_for_date, write_gold
from sluice.operators.transform import used_columns
from sluice.sources.landed import Deliveries
from tests.helpers import lines_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_adds_no_shuffle_and_no_python(spark):
    files = {("01-01-2025", "a.csv"): "order_id,customer_id,total,order_date,ship_date\n1,C,2,2025-01-01,2025-01-02"}
    d = Deliveries(lines_frame(spark, files))
    folders = d.batch_folders()
    names, text, presence = used_columns(d.rules, [c for c, _ in d.column_order(folders)])
    cleaned = _plan(d.transformed())
    parsed = _plan(d.typed_flat(folders, names, text, presence))
    assert "PythonUDF" not in cleaned and "ArrowEvalPython" not in cleaned and "BatchEvalPython" not in cleaned
    assert cleaned.count("Exchange") == parsed.count("Exchange")


def test_gold_day_filter_is_pushed_into_the_scan(spark, scratch):
    df = spark.createDataFrame([(1, "c", "p", "k", 1.0, 1.0, 1.0, "2025-01-01", dt.date(2025, 1, 1))],
                               "order_id bigint, customer_id string, product string, category string, "
                               "quantity double, price double, total double, order_date string, sale_date date")
    write_gold(df, f"{scratch}/gold")
    read = spark.read.parquet(f"{scratch}/gold")
    plan = _plan(rows_for_date(read, dt.date(2025, 1, 1)))
    assert "PartitionFilters: [isnotnull(sale_date" in plan
