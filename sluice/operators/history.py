"""Histories of keyed rows: periods of validity, versions, and what changed between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.merge import _SALT, _null_salt


def with_period(rows: DataFrame, key: str = "order_id", day: str = "sale_date") -> DataFrame:
    """``rows`` with ``valid_to``: the day of the key's next delivery, NULL for the last one.

    The current state of a day holds just the rows delivered by then whose
    ``valid_to`` is later or NULL. Rows without a key are never replaced.
    """
    order = Window.partitionBy(key, _SALT).orderBy(day)
    return rows.withColumn(_SALT, _null_salt([key])).withColumn("valid_to", F.lead(day).over(order)).drop(_SALT)


def versions(rows: DataFrame, compare: Sequence[str], key: str = "order_id", day: str = "sale_date") -> DataFrame:
    """One row per version of each non-NULL key.

    Deliveries in a row that agree in all columns of ``compare`` (NULL equals
    NULL) are one version. Returns the key, ``version`` (from 1),
    ``valid_from``, ``valid_to`` (the next version's first day, NULL for the
    last), ``deliveries`` and the compared values. One shuffle, on the key.
    """
    order, values = Window.partitionBy(key).orderBy(day), F.struct(*compare)
    keyed = rows.where(F.col(key).isNotNull()).select(key, day, values.alias("_values"))
    begins = F.lag(day).over(order).isNull() | ~F.col("_values").eqNullSafe(F.lag("_values").over(order))
    numbered = keyed.withColumn("_begins", begins.cast("int")).withColumn("version", F.sum("_begins").over(order).cast("int"))
    found = numbered.groupBy(key, "version").agg(F.min(day).alias("valid_from"), F.count("*").alias("deliveries"), F.first("_values").alias("_values"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return found.select(key, "version", "valid_from", following.alias("valid_to"), "deliveries", "_values.*")


def changes(old: DataFrame, new: DataFrame, columns: Sequence[str], key: str = "order_id") -> DataFrame:
    """What turns ``old`` into ``new``: ``change`` (insert, update or delete) and the row's ``columns``.

    A column that a table lacks is NULL there. Keys are unique in each table.
    Rows without a key are compared whole and counted: each copy that one table
    has more of gives a row. Equal rows give none; deletes carry the old values.
    """
    def rows(table: DataFrame, name: str) -> DataFrame:
        types = old.select(*[c for c in columns if c in old.columns]).schema.fields + new.schema.fields
        type_of = {f.name: f.dataType for f in reversed(types)}
        return table.select(F.struct(*[(F.col(c) if c in table.columns else F.lit(None)).cast(type_of[c]).alias(c) for c in columns]).alias(name))

    before, after = rows(old, "old"), rows(new, "new")
    keyed = before.where(f"old.{key} is not null").join(after.where(f"new.{key} is not null"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    keyed = keyed.where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    keyed = keyed.select(change.alias("change"), F.coalesce("new", "old").alias("row"))
    side = lambda table, name, sign: table.where(f"{name}.{key} is null").select(F.col(name).alias("row"), F.lit(sign).alias("n"))
    counted = side(before, "old", -1).union(side(after, "new", 1)).groupBy("row").agg(F.sum("n").alias("n")).where("n != 0")
    copies = F.explode(F.sequence(F.lit(1), F.abs("n")))
    unkeyed = counted.select(F.when(F.col("n") > 0, "insert").otherwise("delete").alias("change"), "row", copies).drop("col")
    return keyed.union(unkeyed).select("change", "row.*")


def with_changes(table: DataFrame, changed: DataFrame, key: str = "order_id") -> DataFrame:
    """``table`` brought up to date by the rows of ``changes``; it has their columns."""
    columns = [c for c in changed.columns if c != "change"]
    keyed = table.where(F.col(key).isNotNull()).join(changed.select(key).where(F.col(key).isNotNull()), key, "left_anti").select(*columns)
    keyed = keyed.union(changed.where(F.col(key).isNotNull() & (F.col("change") != "delete")).select(*columns))
    sign = F.when(F.col("change") == "delete", -1).otherwise(1)
    unkeyed = table.where(F.col(key).isNull()).select(*columns, F.lit(1).alias("_n"))
    unkeyed = unkeyed.union(changed.where(F.col(key).isNull()).select(*columns, sign)).groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return keyed.union(unkeyed.select(*columns, F.explode(F.sequence(F.lit(1), "_n")).alias("_n")).select(*columns))
