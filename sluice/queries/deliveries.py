"""Jobs over every delivered row: the curated history, merge classes and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.config import SALES
from sluice.operators.gold import curate, read_gold, write_gold
from sluice.operators.merge import delivery_kinds, duplicate_keys
from sluice.session import work_dir
from sluice.sources import Snapshot

# Gold columns an update is compared on to tell whether it changed anything.
COMPARED = ("customer_id", "product", "category", "quantity", "price", "total", "order_date")


def _rows(spark: SparkSession, root: str, infer: bool = True) -> DataFrame:
    """Cleaned rows of every batch-day folder; ``infer=False`` when no free-text column is read."""
    return Snapshot(spark, root).deliveries().transformed(infer=infer)


def read_all_folders(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every batch-day folder, its fields named by normalised header."""
    recs = Snapshot(spark, root).deliveries().records()
    return recs.select("folder", "file_name", "line_no", "batch_date", "fields")


def publish_gold_history(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Write the curated history, one partition per day, and read the root back."""
    gold_root = gold_root or work_dir(spark, "gold")
    write_gold(_rows(spark, root), gold_root)
    return read_gold(spark, gold_root)


def daily_gold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day and category (spellings kept apart): rows, distinct orders, summed total."""
    gold = curate(_rows(spark, root))
    return gold.groupBy("sale_date", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total").alias("sum_total"),
    )


def top_products_by_day(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per day, the ``k`` products with most units delivered; ties go to the smaller name."""
    units = (_rows(spark, root).filter(F.col("product").isNotNull() & F.col("quantity").isNotNull())
             .groupBy("sale_date", "product").agg(F.sum("quantity").alias("units")))
    w = Window.partitionBy("sale_date").orderBy(F.col("units").desc(), F.col("product").asc())
    ranked = units.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("sale_date", "rank", "product", "units")


def sales_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per day, each sales channel's share of the delivered rows, spellings folded."""
    d = Snapshot(spark, root).deliveries()
    folders = [r.folder for r in d.folder_info() if r.batch_date is not None and "sales_channel" in r.names]
    if not folders:
        return spark.createDataFrame([], "sale_date date, channel string, rows bigint, share double")
    rows = d.transformed(folders)
    channel = F.coalesce(F.lower(F.trim("sales_channel")), F.lit("unknown"))
    per = rows.groupBy("sale_date", channel.alias("channel")).agg(F.count(F.lit(1)).alias("rows"))
    day = Window.partitionBy("sale_date")
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(day))


def category_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Delivered category spellings grouped under their trimmed, lower-case form."""
    rows = _rows(spark, root).filter(F.col("category").isNotNull())
    return rows.groupBy(F.lower(F.trim("category")).alias("canonical"), F.col("category").alias("spelling")).agg(
        F.count(F.lit(1)).alias("lines"))


def _measure_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per data line and measure present in its folder: sale_date, measure, text."""
    recs = Snapshot(spark, root).deliveries().records()
    cells = F.array(*[F.struct(F.lit(m).alias("measure"),
                               F.map_contains_key("fields", F.lit(m)).alias("present"),
                               F.col("fields")[m].alias("text"))
                      for m in SALES.measures])
    return recs.select(F.col("batch_date").alias("sale_date"), F.inline(cells)).filter("present")


def dirty_measure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and present measure: lines, empty fields, unparsable text and the smallest example."""
    cells = _measure_cells(spark, root)
    bad = F.col("text").isNotNull() & F.col("text").try_cast("double").isNull()
    return cells.groupBy("sale_date", "measure").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("text").isNull()).alias("empty"),
        F.count_if(bad).alias("unparsable"),
        F.min(F.when(bad, F.col("text"))).alias("example"),
    )


def discount_clamp_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per day, discounts before clamping: below zero, above one, NaN, NULL, defaulted, in range."""
    recs = Snapshot(spark, root).deliveries().records()
    present = F.map_contains_key("fields", F.lit(SALES.rate))
    v = F.col("fields")[SALES.rate].try_cast("double")
    nan = F.isnan(v)
    return recs.groupBy(F.col("batch_date").alias("sale_date")).agg(
        F.count_if(present & (v < 0)).alias("below_zero"),
        F.count_if(present & (v > 1) & ~nan).alias("above_one"),
        F.count_if(present & nan).alias("nan"),
        F.count_if(present & v.isNull()).alias("null_value"),
        F.count_if(~present).alias("defaulted"),
        F.count_if(present & (v >= 0) & (v <= 1) & ~nan).alias("in_range"),
    )


def total_mismatch_audit(spark: SparkSession, root: str, tolerance: float = 0.005) -> DataFrame:
    """Rows whose total differs from price times quantity (the job never recomputes total)."""
    d = Snapshot(spark, root).deliveries()
    folders = [r.folder for r in d.folder_info()
               if r.batch_date is not None and "price" in r.names and "quantity" in r.names]
    if not folders:
        return spark.createDataFrame([], "folder string, file_name string, line_no int, order_id bigint, "
                                         "total double, expected double")
    rows = d.transformed(folders, infer=False)
    expected = F.col("price") * F.col("quantity")
    return rows.filter(F.col("total").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
                       & (F.abs(F.col("total") - expected) > tolerance)).select(
        "folder", "file_name", "line_no", "order_id", "total", expected.alias("expected"))


def null_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows without an order number; the merge always inserts them."""
    rows = _rows(spark, root, infer=False).filter(F.col("order_id").isNull())
    return rows.select("folder", "file_name", "line_no", "sale_date", "total")


def merge_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers delivered more than once on one day, which must stop the merge."""
    return duplicate_keys(_rows(spark, root, infer=False), ["sale_date", "order_id"])


def _kinds(spark: SparkSession, root: str) -> DataFrame:
    return delivery_kinds(_rows(spark, root), compare=COMPARED)


def merge_update_matched(spark: SparkSession, root: str) -> DataFrame:
    """Rows that update an order delivered on an earlier day, and whether anything changed."""
    k = _kinds(spark, root).filter(F.col("previous_day").isNotNull())
    return k.select("order_id", "sale_date", F.col("previous_day").alias("previous_sale_date"), "changed")


def merge_insert_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose order was never delivered before; rows without an order number included."""
    k = delivery_kinds(_rows(spark, root, infer=False)).filter(F.col("previous_day").isNull())
    return k.select("order_id", "sale_date", "file_name", "line_no")


def updates_inserts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per day: inserts, updates, inserts without an order number, and data lines."""
    k = delivery_kinds(_rows(spark, root, infer=False))
    upd = F.col("previous_day").isNotNull()
    return k.groupBy("sale_date").agg(
        F.count_if(~upd).alias("inserts"),
        F.count_if(upd).alias("updates"),
        F.count_if(F.col("order_id").isNull()).alias("null_keys"),
        F.count(F.lit(1)).alias("data_lines"),
    )


def redelivery_noop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Per day: updates, those that change nothing but the day, and their share."""
    d = Snapshot(spark, root).deliveries()
    days = d.folder_table(d.batch_folders()).select(F.col("batch_date").alias("sale_date")).distinct()
    k = delivery_kinds(d.transformed(), compare=COMPARED).filter(F.col("previous_day").isNotNull())
    per = k.groupBy("sale_date").agg(F.count(F.lit(1)).alias("updates"),
                                     F.count_if(~F.col("changed")).alias("unchanged"))
    out = days.join(per, "sale_date", "left").fillna(0, ["updates", "unchanged"])
    share = F.when(F.col("updates") > 0, F.col("unchanged") / F.col("updates"))
    return out.select("sale_date", "updates", "unchanged", share.alias("share"))


def order_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Per order: deliveries, first and last day, the total on each and whether it changed."""
    rows = _rows(spark, root, infer=False).filter(F.col("order_id").isNotNull())
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.min_by("total", "sale_date").alias("first_total"),
        F.max_by("total", "sale_date").alias("last_total"),
        (F.count_distinct("total") > 1).alias("total_changed"),
    )


def approx_heavy_customers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Customers with more than ``share`` of all delivered lines.

    Counts are combined map-side per task, so a customer holding a large
    part of the rows never gathers in one task; memory stays bounded by the
    hash aggregate, which spills.
    """
    rows = _rows(spark, root).filter(F.col("customer_id").isNotNull())
    counts = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    all_lines = rows.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("lines") > all_lines * share).select("customer_id", "lines")


def approx_distinct_customers_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per day in the curated history (HyperLogLog++)."""
    gold = curate(_rows(spark, root)).filter(F.col("customer_id").isNotNull())
    return gold.groupBy("sale_date").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def transform_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every batch-day folder as a cleaned, silver-shaped row with its lineage."""
    return _rows(spark, root)
