"""Versions, restated months and table changes on rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators.history import changes, versions, with_changes
from sluice.queries import history
from sluice.queries.current import silver_as_of_date
from tests.helpers import lines_frame

HEADER = "order_id,customer_id,product,category,quantity,price,total,order_date,ship_date\n"

# Made-up deliveries for the test.
FILES = {
    ("31-12-2024", "a.csv"): HEADER + "1,C1,P,K,1,1,10,2024-12-30,\n2,C2,P,K,1,1,20,2024-12-31,\n,C1,P,K,1,1,5,2024-12-31,",
    ("02-01-2025", "a.csv"): HEADER + "1,c1 ,P,K,1,1,10,2024-12-30,\n2,C2,P,K,1,1,21,2024-12-31,\n3,C1,P,K,1,1,30,2025-01-02,\n,C1,P,K,1,1,6,2024-12-31,",
    ("03-01-2025", "a.csv"): HEADER + "2,C2,P,K,1,1,21,2024-12-31,\n3,C1,P,K,1,1,n/a,n/a,",
}


def day(text):
    return dt.date.fromisoformat(text)


def snapshot(spark, root):
    lines_frame(spark, FILES).write.parquet(f"{root}/delivery_lines.parquet")
    landed = {("31-12-2024", "a.csv"): 5, ("02-01-2025", "a.csv"): 3, ("03-01-2025", "a.csv"): 4}
    rows = [(f"{f}/{n}", f, n, dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc), None) for (f, n), d in landed.items()]
    spark.createDataFrame(rows, "path string, folder string, file_name string, landed_at timestamp, source_system string").write.parquet(f"{root}/delivery_files.parquet")
    return root


def test_reports(spark, scratch):
    root = snapshot(spark, f"{scratch}/snapshot")
    found = sorted((r.order_id, r.version, r.valid_from, r.valid_to, r.deliveries, r.total) for r in history.order_versions(spark, root).collect())
    assert found == [
        (1, 1, day("2024-12-31"), day("2025-01-02"), 1, 10.0), (1, 2, day("2025-01-02"), None, 1, 10.0),
        (2, 1, day("2024-12-31"), day("2025-01-02"), 1, 20.0), (2, 2, day("2025-01-02"), None, 2, 21.0),
        (3, 1, day("2025-01-02"), day("2025-01-03"), 1, 30.0), (3, 2, day("2025-01-03"), None, 1, None),
    ]
    months = sorted(map(tuple, history.month_close_restatement(spark, root).collect()))
    assert months == [(day("2024-12-01"), 3, 4, 35.0, 42.0)]
    late = sorted(map(tuple, history.late_redelivery_conflicts(spark, root).collect()))
    assert late == [("31-12-2024/a.csv", 3, 2, day("2024-12-31"), 20.0, day("2025-01-03"), 21.0)]
    cohorts = sorted((r.cohort_month, r.months_later, r.customers, r.orders) for r in history.customer_cohorts(spark, root).collect())
    assert cohorts == [(day("2024-12-01"), 0, 2, 2)]


def test_versions_agree_with_past_states(spark, data_dir):
    root, on = f"{data_dir}/sf0.001", day("2025-01-20")
    valid = history.order_versions(spark, root).where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))
    columns = ["order_id", "customer_id", "product", "category", "quantity", "price", "total"]
    state = silver_as_of_date(spark, root, on).where("order_id is not null").select(*columns)
    assert state.count() == valid.count() and state.exceptAll(valid.select(*columns)).isEmpty()


def test_months_agree_with_past_states(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {r.order_month: r for r in history.month_close_restatement(spark, root).collect()}
    for month, end in (("2024-12", "2024-12-31"), ("2025-02", "2025-02-28")):
        state = history.current_state(spark, root, until=day(end), infer=False).where(F.col("order_date").startswith(f"{month}-"))
        rows, total = state.agg(F.count("*"), F.sum("total")).first()
        assert (found[day(f"{month}-01")].closed_orders, round(found[day(f"{month}-01")].closed_total, 4)) == (rows, round(total, 4))


def test_changes_turn_one_table_into_the_other(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "x"), (None, "x"), (None, "y")], "order_id long, v string")
    new = spark.createDataFrame([(1, "a", 1), (2, "b", None), (4, "d", None), (None, "x", None), (None, "z", None), (None, "z", None)], "order_id long, v string, w int")
    columns = ["order_id", "v", "w"]
    found = changes(old, new, columns)
    rows = lambda frame: sorted(map(tuple, frame.collect()), key=repr)
    assert rows(found) == sorted([
        ("update", 1, "a", 1), ("update", 2, "b", None), ("delete", 3, "c", None), ("insert", 4, "d", None),
        ("delete", None, "x", None), ("delete", None, "y", None), ("insert", None, "z", None), ("insert", None, "z", None),
    ], key=repr)
    assert rows(with_changes(old.withColumn("w", F.lit(None).cast("int")), found)) == rows(new)
    assert changes(new, new, columns).isEmpty()
    assert versions(old.withColumn("sale_date", F.lit(day("2025-01-01"))), ["v"]).count() == 3
