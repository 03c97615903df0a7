"""Which folders a run opens, and what later sessions find."""

import datetime as dt

import pytest

from sluice.functions.measures import whole_number

HEADER = "order_id,customer_id,product,category,quantity,price,total,discount_percent,discount_amount,order_date,ship_date"


def line(order: int, total: int = 1) -> str:
    return f"{order},C,P,K,1,1,{total},0,0,2025-01-01,2025-01-02"


def test_whole_numbers_of_any_length_keep_their_digits(spark):
    given = {"007": "7", "+5": "5", "-0012": "-12", "0": "0", "-00": "0", "+0": "0", "9" * 45: "9" * 45, "100": "100"}
    rows = spark.createDataFrame([(k,) for k in given], "v string")
    assert {r.v: r.n for r in rows.select("v", whole_number(rows.v).alias("n")).collect()} == given
