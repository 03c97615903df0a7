"""The curated (gold) history: a dataset's business columns, one Parquet partition per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import SALES, SalesRules

def curate(df: DataFrame, rules: SalesRules = SALES) -> DataFrame:
    """Select the gold columns in published order."""
    return df.select(*[F.col(c) for c in rules.gold_columns])


def rows_for_date(df: DataFrame, day: dt.date, rules: SalesRules = SALES) -> DataFrame:
    """Rows of one batch day; the equality reaches the scan as a pushed filter."""
    return df.filter(F.col(rules.batch_column) == F.lit(day).cast("date"))


def partition_dir(root: str, day: dt.date, rules: SalesRules = SALES) -> str:
    return f"{root.rstrip('/')}/{rules.batch_column}={day.isoformat()}"


def write_gold(df: DataFrame, root: str, day: dt.date | None = None, rules: SalesRules = SALES) -> None:
    """Replace gold partitions and leave every other day alone.

    With ``day`` the partition folder of that day is overwritten, so an empty
    DataFrame empties the day. Without it, each day present in ``df`` is
    replaced by dynamic partition overwrite, after a rebalance on the day so
    that a hot day is split across tasks instead of landing in one.
    """
    gold = curate(df, rules)
    if day is not None:
        gold.drop(rules.batch_column).write.mode("overwrite").parquet(partition_dir(root, day, rules))
        return
    (gold.hint("rebalance", rules.batch_column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(rules.batch_column).parquet(root))


def read_gold(spark: SparkSession, root: str, rules: SalesRules = SALES) -> DataFrame:
    """The gold root read back; the day comes back as a date from the ISO folder names."""
    from sluice.plans.store import list_dirs

    schema = ", ".join(f"`{c}` {rules.type_of(c)}" for c in rules.gold_columns)
    if not any(d.startswith(f"{rules.batch_column}=") for d in list_dirs(spark, root)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root)
