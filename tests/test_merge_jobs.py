"""Which delivered rows update orders, insert them or stop a merge; expected rows are written by hand."""

import datetime as dt

import pytest

from sluice.queries import current, deliveries
from tests.helpers import lines_frame

HEADER = "order_id,customer_id,product,category,quantity,price,total,order_date,ship_date\n"

# Deliveries made up for the test: order 1 comes on three days and changes on the last one.
FILES = {
    ("02-01-2025", "a.csv"): HEADER + "1,C1,Desk,Home,1,10,10,2025-01-01,2025-01-03\n2,C2,Pen,Office,2,1,2,2025-01-01,\n,C3,Cup,Home,1,4,4,2025-01-01,",
    ("03-01-2025", "b.csv"): HEADER + "1,C1,Desk,Home,1,10,10,2025-01-01,2025-01-03\n,C3,Cup,Home,1,4,4,2025-01-01,",
    ("5-1-2025", "c.csv"): HEADER + "1,C1,Desk,Home,3,10,30,2025-01-01,2025-01-03\n3,C4,Mug,Home,1,5,5,2025-01-04,",
    ("tmp", "x.csv"): HEADER + "1,C1,Desk,Home,9,10,90,2025-01-01,\n1,C1,Desk,Home,9,10,90,2025-01-01,",
}
SECOND, THIRD, FIFTH = (dt.date(2025, 1, day) for day in (2, 3, 5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("merge"))
    lines_frame(spark, FILES).write.parquet(f"{root}/delivery_lines.parquet")
    return root


def test_updates_name_the_day_before_and_whether_anything_changed(spark, folder):
    found = {tuple(r) for r in deliveries.merge_update_matched(spark, folder).collect()}
    assert found == {(1, THIRD, SECOND, False), (1, FIFTH, THIRD, True)}


def test_inserts_are_new_orders_and_rows_without_a_number(spark, folder):
    found = sorted((tuple(r) for r in deliveries.merge_insert_unmatched(spark, folder).collect()), key=lambda r: r[2:])
    assert found == [(1, SECOND, "a.csv", 2), (2, SECOND, "a.csv", 3), (None, SECOND, "a.csv", 4), (None, THIRD, "b.csv", 3), (3, FIFTH, "c.csv", 3)]


def test_keys_repeated_within_a_day(spark, folder, tmp_path):
    assert deliveries.merge_duplicate_keys(spark, folder).collect() == []
    again = FILES | {("05-01-2025", "d.csv"): HEADER + "3,C4,Mug,Home,1,5,5,2025-01-04,\n,C5,Cup,Home,1,4,4,2025-01-01,\n,C5,Cup,Home,1,4,4,2025-01-01,"}
    lines_frame(spark, again).write.parquet(f"{tmp_path}/delivery_lines.parquet")
    assert [(r.sale_date, r.order_id, r.n) for r in deliveries.merge_duplicate_keys(spark, str(tmp_path)).collect()] == [(FIFTH, 3, 2)]


def test_current_state_keeps_the_latest_row_of_each_order(spark, folder):
    found = current.scd1_current_state(spark, folder).select("order_id", "sale_date", "total").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, FIFTH, 30.0), (2, SECOND, 2.0), (3, FIFTH, 5.0), (None, SECOND, 4.0), (None, THIRD, 4.0)], key=str)


def test_state_as_of_a_day_ignores_later_deliveries(spark, folder):
    # Without a discount column the default of 1 applies, so nothing is left of the price.
    rows = current.silver_as_of_date(spark, folder, THIRD).select("order_id", "sale_date", "total", "discount_percent", "final_price")
    found = set(map(tuple, rows.collect()))
    assert found == {(1, THIRD, 10.0, 1.0, 0.0), (2, SECOND, 2.0, 1.0, 0.0), (None, SECOND, 4.0, 1.0, 0.0), (None, THIRD, 4.0, 1.0, 0.0)}


def test_redeliveries_that_change_nothing(spark, folder):
    found = sorted(map(tuple, deliveries.redelivery_noop_updates(spark, folder).collect()))
    assert found == [(SECOND, 0, 0, None), (THIRD, 1, 1, 1.0), (FIFTH, 1, 0, 0.0)]
