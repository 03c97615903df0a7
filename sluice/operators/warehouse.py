"""Warehouse typing and the load ledger.

Gold rows are cast to the warehouse's column types; a row with text longer
than the warehouse's limit, or a value its type cannot hold, is rejected and
its whole day stays pending. The ledger records each loaded day once, and
only after the load succeeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.config import SALES, SalesRules
from sluice.functions.dates import parse_marker_key

# Warehouse column type for each Spark type; anything else is stored as text.
WAREHOUSE_TYPES: list[tuple[type, str]] = [
    (T.StringType, "VARCHAR(255)"),
    (T.IntegerType, "INT"),
    (T.LongType, "BIGINT"),
    (T.DoubleType, "DOUBLE PRECISION"),
    (T.FloatType, "FLOAT4"),
    (T.BooleanType, "BOOLEAN"),
    (T.TimestampType, "TIMESTAMP"),
    (T.TimestampNTZType, "TIMESTAMP"),
    (T.DateType, "DATE"),
    (T.DecimalType, "DECIMAL(18,2)"),
]
FALLBACK = "VARCHAR(255)"


def warehouse_type(dtype: T.DataType) -> str:
    """Warehouse type name for a Spark type, dispatched on the type's class."""
    for cls, name in WAREHOUSE_TYPES:
        if isinstance(dtype, cls):
            return name
    return FALLBACK


def _spark_type(wh: str) -> T.DataType:
    return {
        "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE PRECISION": T.DoubleType(),
        "FLOAT4": T.FloatType(), "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(),
        "DATE": T.DateType(), "DECIMAL(18,2)": T.DecimalType(18, 2),
    }.get(wh, T.StringType())


def warehouse_schema(schema: T.StructType) -> T.StructType:
    """The Spark schema of a warehouse table derived from a gold schema."""
    return T.StructType([T.StructField(f.name, _spark_type(warehouse_type(f.dataType)), True)
                         for f in schema.fields])


def _offends(c: str, dtype: T.DataType, rules: SalesRules) -> Column:
    col = F.col(f"`{c}`")
    wh = warehouse_type(dtype)
    if wh == FALLBACK:
        text = col if isinstance(dtype, T.StringType) else (
            F.to_json(col) if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)) else col.cast("string"))
        return F.coalesce(F.length(text) > rules.max_text, F.lit(False))
    target = _spark_type(wh)
    if target == dtype:
        return F.lit(False)
    return col.isNotNull() & col.try_cast(target).isNull()


def conform(df: DataFrame, rules: SalesRules = SALES) -> DataFrame:
    """Add ``fits`` and ``reason`` (the first offending column in column order) to every row."""
    checks = [(f.name, _offends(f.name, f.dataType, rules)) for f in df.schema.fields]
    reason = F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks], F.lit(None).cast("string"))
    return df.withColumn("reason", reason).withColumn("fits", F.col("reason").isNull())


def cast_to_warehouse(df: DataFrame) -> DataFrame:
    """Rows that fit, cast to the warehouse column types."""
    target = warehouse_schema(df.schema)
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields])


def loadable_days(conformed: DataFrame, day: str = "sale_date") -> DataFrame:
    """Days whose rows all fit, with their row counts: (day, rows)."""
    per = conformed.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), F.bool_and("fits").alias("all_fit"))
    return per.filter("all_fit").select(day, "rows")


def ledger_from_markers(markers: DataFrame, rules: SalesRules = SALES) -> DataFrame:
    """Marker objects of earlier loads as ledger rows: (dataset, batch_date, marked_at)."""
    day = parse_marker_key(F.col("marker_key"), rules)
    return markers.select(F.lit(rules.dataset).alias("dataset"), day.alias("batch_date"),
                          F.col("written_at").cast("timestamp").alias("marked_at")).filter(
        F.col("batch_date").isNotNull())


def pending_loads(gold: DataFrame, ledger: DataFrame, dataset: str = "sales", day: str = "sale_date") -> DataFrame:
    """Gold days absent from the ledger, with their row counts.

    Gold is counted per day map-side first, so both sides of the anti join
    hold one row per day; Spark's runtime size check picks the join.
    """
    loaded = ledger.filter(F.col("dataset") == dataset).select(F.col("batch_date").alias(day)).distinct()
    per_day = gold.groupBy(day).agg(F.count(F.lit(1)).alias("gold_rows"))
    return per_day.join(loaded, day, "left_anti")


def record_load(ledger: DataFrame, loaded_days: DataFrame, dataset: str = "sales", day: str = "sale_date") -> DataFrame:
    """The ledger after adding the loaded days, each once."""
    new = loaded_days.select(F.lit(dataset).alias("dataset"), F.col(day).cast("date").alias("batch_date"))
    return ledger.select("dataset", "batch_date").unionByName(new).distinct()
