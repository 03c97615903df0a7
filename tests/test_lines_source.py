"""Parsing landed lines: headers per folder, quoting, copies, odd folders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.merge import latest_per_key
from sluice.sources.landed import Deliveries
from tests.helpers import lines_frame

# Made-up delivered files for the test, with deliberately dirty rows and headers.
FILES = {
    ("30-12-2024", "a.csv"): 'Order ID,Customer ID,Product,Total,Order Date,Ship Date,Promo Code\n'
                             '1,C1,"Desk, ""oak""",10,2024-12-28,2024-12-30,007\n'
                             ',C2,Pen,5,2024-12-28,,012\n'
                             ',C2,Pen,5,2024-12-28,,012',
    ("30-12-2024", "b.csv"): 'Order ID,Customer ID,Product,Total,Order Date,Ship Date,Promo Code\n'
                             '2,C3,Lamp,7.5,2024-12-29,2024-12-30,',
    ("7-1-2025", "c.csv"): 'ship_date,total,order_id,customer_id,product,order_date,promo_code\n'
                           '2025-01-09,12,1,C1 ,Desk,2024-12-28,SAVE10\n'
                           '2025-01-09,n/a,3,c9,Mug,2025-01-06,007',
    ("tmp", "x.csv"): "Order ID,order_id,Total\n1,2,3",
}


@pytest.fixture
def deliveries(spark):
    # Every row twice: copies of one line count once.
    return Deliveries(lines_frame(spark, FILES, copies=2))


def test_folders_and_days(deliveries):
    info = {r.folder: r for r in deliveries.folder_info()}
    assert info["7-1-2025"].batch_date == dt.date(2025, 1, 7)
    assert info["tmp"].batch_date is None
    assert deliveries.batch_folders() == ["30-12-2024", "7-1-2025"]


def test_records_follow_each_folders_header(deliveries):
    recs = {(r.folder, r.file_name, r.line_no): r.fields for r in deliveries.records().collect()}
    assert len(recs) == 6
    assert recs[("30-12-2024", "a.csv", 2)]["product"] == 'Desk, "oak"'
    assert recs[("30-12-2024", "a.csv", 3)]["order_id"] is None
    assert recs[("7-1-2025", "c.csv", 2)]["customer_id"] == "C1 "
    assert recs[("7-1-2025", "c.csv", 2)]["total"] == "12"


def test_repeated_null_key_lines_are_separate_rows(deliveries):
    rows = deliveries.transformed().filter(F.col("order_id").isNull()).collect()
    assert sorted(r.line_no for r in rows) == [3, 4]


def test_inference_drops_leading_zeros_only_in_all_number_folders(deliveries):
    rows = {(r.folder, r.order_id): r.promo_code for r in deliveries.transformed().collect()}
    assert rows[("30-12-2024", 1)] == "7"
    assert rows[("7-1-2025", 3)] == "007"
    assert rows[("7-1-2025", 1)] == "SAVE10"


def test_latest_delivery_wins_and_null_keys_stay(deliveries):
    state = latest_per_key(deliveries.transformed(), "order_id", ("sale_date",), ("file_path", "line_no"))
    rows = state.collect()
    keyed = {r.order_id: r for r in rows if r.order_id is not None}
    assert keyed[1].sale_date == dt.date(2025, 1, 7) and keyed[1].customer_id == "C1 "
    assert keyed[3].total is None and keyed[3].final_price is None
    assert sum(1 for r in rows if r.order_id is None) == 2


def test_colliding_header_fails_the_read(deliveries):
    with pytest.raises(Exception, match="colliding"):
        deliveries.records(["tmp"]).collect()


def test_differing_headers_in_one_folder_fail(spark):
    files = {("01-01-2025", "a.csv"): "order_id,total\n1,2", ("01-01-2025", "b.csv"): "total,order_id\n3,4"}
    with pytest.raises(Exception, match="differing"):
        Deliveries(lines_frame(spark, files)).records().collect()


def test_declaring_no_copies_gives_the_same_rows(spark):
    one = lines_frame(spark, {k: v for k, v in FILES.items() if k[0] != "tmp"})
    with_check = Deliveries(one).transformed().collect()
    without = Deliveries(one, copies=False).transformed().collect()
    assert sorted(map(tuple, with_check), key=str) == sorted(map(tuple, without), key=str)
