"""Jobs over the current state: one row per order as of its latest delivery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.gold import curate
from sluice.operators.merge import latest_per_key, scd1_merge
from sluice.operators.schema import add_new_columns, align_to
from sluice.operators.transform import silver_columns
from sluice.sources import Snapshot

# Days the recovery and merge scenarios are pinned to.
AS_OF_DAY = dt.date(2025, 1, 2)
MERGE_TARGET_UNTIL = dt.date(2025, 2, 14)
MERGE_SOURCE_FOLDER = "15-02-2025"
CATCH_UP_FROM = dt.date(2025, 1, 31)
PROJECTION_DAY = dt.date(2025, 3, 7)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def current_state(spark: SparkSession, root: str, until: dt.date | None = None, infer: bool = True) -> DataFrame:
    """Latest delivered row of every order (and every row without an order number)."""
    d = Snapshot(spark, root).deliveries()
    rows = d.transformed(d.batch_folders(until=until), infer=infer)
    return silver_columns(latest_per_key(rows, "order_id", ("sale_date",), ("file_path", "line_no")))


def _canonical(c: str) -> F.Column:
    return F.lower(F.trim(F.col(c)))


def current_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category (trimmed, lower case): current orders, gross total and net revenue."""
    s = current_state(spark, root)
    return s.groupBy(_canonical("category").alias("category")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("gross"), F.sum("final_price").alias("net"))


def top_customers_current(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest current net value; ties by customer id."""
    s = current_state(spark, root).filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    per = s.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("final_price").alias("net"))
    order = [F.col("net").desc_nulls_last(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "customer_id", "orders", "net")


def promo_code_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per stored promo code: current orders and their net value."""
    s = current_state(spark, root).filter(F.col("promo_code").isNotNull())
    return s.groupBy("promo_code").agg(F.count(F.lit(1)).alias("orders"), F.sum("final_price").alias("net"))


def _iso(c: str) -> F.Column:
    return F.when(F.col(c).rlike(ISO_DATE), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def ship_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipment over current orders with two real dates."""
    s = current_state(spark, root, infer=False)
    lag = F.datediff(_iso("ship_date"), _iso("order_date"))
    return s.filter(lag.isNotNull()).groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("orders"))


def ship_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Current orders shipped before they were ordered, or with an order date that is no date."""
    s = current_state(spark, root, infer=False).filter(F.col("order_id").isNotNull())
    od, sd = _iso("order_date"), _iso("ship_date")
    problem = (F.when(od.isNotNull() & sd.isNotNull() & (sd < od), "ship_before_order")
               .when(F.col("order_date").isNotNull() & od.isNull(), "bad_order_date"))
    return s.select("order_id", "order_date", "ship_date", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def approx_total_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per category: quartiles and the 99th percentile of current totals (rank error below 1/accuracy)."""
    s = current_state(spark, root).filter(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.25, 0.5, 0.75, 0.99], accuracy)
    per = s.groupBy(_canonical("category").alias("category")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("category", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))])


def watermark_max(spark: SparkSession, root: str) -> DataFrame:
    """The latest day in the current state (NULL when empty), which is the latest day delivered."""
    return Snapshot(spark, root).deliveries().transformed(infer=False).agg(F.max("sale_date").alias("max_date"))


def gold_projection(spark: SparkSession, root: str, day: dt.date = PROJECTION_DAY) -> DataFrame:
    """One day's current rows in the nine published columns."""
    s = current_state(spark, root)
    return curate(s.filter(F.col("sale_date") == F.lit(day).cast("date")))


def silver_as_of_date(spark: SparkSession, root: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The current state as it stood after ``day``."""
    s = current_state(spark, root, until=day)
    return s.select("order_id", "customer_id", "product", "category", "quantity", "price", "total",
                    "discount_percent", "sale_date", "final_price")


def merged_state(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Evolve the target with the batch's new columns, align the batch, and upsert it."""
    evolved = add_new_columns(target, batch)
    source = align_to(latest_per_key(batch, "order_id", ("sale_date",), ("file_path", "line_no")), evolved.schema)
    return scd1_merge(evolved, source, "order_id")


def scd1_merge_day(spark: SparkSession, root: str, until: dt.date = MERGE_TARGET_UNTIL,
                   folder: str = MERGE_SOURCE_FOLDER) -> DataFrame:
    """Merge one day's cleaned rows into the state stored up to ``until``."""
    d = Snapshot(spark, root).deliveries()
    target = silver_columns(latest_per_key(d.transformed(d.batch_folders(until=until)), "order_id",
                                           ("sale_date",), ("file_path", "line_no")))
    source = silver_columns(d.transformed([folder]))
    out = merged_state(target, source)
    return out.select("order_id", "customer_id", "product", "category", "quantity", "price", "total",
                      "discount_percent", "order_date", "ship_date", "sale_date", "final_price", "promo_code")


def catch_up_single_merge(spark: SparkSession, root: str, since: dt.date = CATCH_UP_FROM) -> DataFrame:
    """Merge every day after ``since`` into the stored state in one pass."""
    d = Snapshot(spark, root).deliveries()
    target = silver_columns(latest_per_key(d.transformed(d.batch_folders(until=since)), "order_id",
                                           ("sale_date",), ("file_path", "line_no")))
    later = [f for f in d.batch_folders() if f not in set(d.batch_folders(until=since))]
    out = merged_state(target, silver_columns(d.transformed(later))) if later else target
    for c in ("promo_code", "sales_channel"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select("order_id", "customer_id", "product", "category", "quantity", "price", "total",
                      "discount_percent", "discount_amount", "order_date", "ship_date", "sale_date",
                      "final_price", "promo_code", "sales_channel")


def scd1_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The current-state table after every batch-day folder has been merged in date order."""
    return current_state(spark, root)
