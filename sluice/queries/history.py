"""Jobs over all deliveries of an order: versions, restated months, late conflicts, returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import parse_batch_date
from sluice.operators.history import versions, with_period
from sluice.queries.current import _canonical, _iso, current_state
from sluice.sources import Snapshot

VERSION_COLUMNS = ("customer_id", "product", "category", "quantity", "price", "total", "order_date")


def order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order with the days on which it was valid."""
    return versions(Snapshot(spark, root).deliveries().transformed(), VERSION_COLUMNS)


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per month of order, the orders and revenue known at its end and those known now.

    A row belongs to one month only, so its own period of validity tells
    whether the month's closing state has it. All months take one pass.
    """
    rows = with_period(Snapshot(spark, root).deliveries().transformed(infer=False))
    ordered = _iso("order_date")
    month, end = F.trunc(ordered, "month").cast("date"), F.last_day(ordered)
    closed = (F.col("sale_date") <= end) & (F.col("valid_to").isNull() | (F.col("valid_to") > end))
    rows = rows.select(month.alias("order_month"), "total", closed.alias("closed"), F.col("valid_to").isNull().alias("final"))
    found = rows.where("order_month is not null and (closed or final)").groupBy("order_month")
    total = lambda state: F.sum(F.when(F.col(state), F.col("total"))).alias(f"{state}_total")
    return found.agg(F.count_if("closed").alias("closed_orders"), F.count_if("final").alias("final_orders"), total("closed"), total("final"))


def late_redelivery_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lines of late files whose total differs from that of the newer delivery that superseded them."""
    snap = Snapshot(spark, root)
    files = snap.files.select("folder", "file_name", "landed_at", parse_batch_date("folder").alias("day")).where("day is not null")
    # One row per day: when the first file of any later day landed.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first = files.groupBy("day").agg(F.min("landed_at").alias("first")).select("day", F.min("first").over(later).alias("later_first"))
    late = files.join(first, "day").where("landed_at > later_first").select("folder", "file_name", F.lit(True).alias("late"))
    rows = snap.deliveries().transformed(infer=False).where("order_id is not null").join(late, ["folder", "file_name"], "left")
    last = F.max(F.struct("sale_date", "total")).over(Window.partitionBy("order_id"))
    rows = rows.withColumn("last", last).where("late and last.sale_date > sale_date and not (total <=> last.total)")
    return rows.select(F.concat_ws("/", "folder", "file_name").alias("path"), "line_no", "order_id", "sale_date", F.col("total").alias("late_total"),
                       F.col("last.sale_date").alias("current_sale_date"), F.col("last.total").alias("current_total"))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first order, how many customers order again in later months, and what they spend."""
    state = current_state(spark, root, infer=False).where("order_id is not null")
    customer, month = F.nullif(_canonical("customer_id"), F.lit("")), F.trunc(_iso("order_date"), "month").cast("date")
    rows = state.select(customer.alias("customer"), month.alias("month"), "final_price").where("customer is not null and month is not null")
    # A customer's months are few; orders are summed before the first month is looked up.
    monthly = rows.groupBy("customer", "month").agg(F.count("*").alias("orders"), F.sum("final_price").alias("net"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    return monthly.groupBy("cohort_month", later).agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("net").alias("net"))
