"""The type 1 upsert and the checks around it.

A matched row is replaced whole, NULLs included; an unmatched row is
inserted; nothing is deleted. The key test is ``=``, so a NULL key never
matches and such rows are always inserted. Several days are applied in one
pass by keeping each key's latest row, which equals merging them one by one
in date order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LATER = "__later"
_SALT = "__salt"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _no_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def matched_updates(target: DataFrame, source: DataFrame, keys: str | Sequence[str] = "order_id") -> DataFrame:
    """Source rows whose key is already in the target."""
    ks = _keys(keys)
    return source.join(target.select(*ks).filter(_no_null(ks)), ks, "left_semi").select(*source.columns)


def unmatched_inserts(target: DataFrame, source: DataFrame, keys: str | Sequence[str] = "order_id") -> DataFrame:
    """Source rows whose key is not in the target; NULL keys always qualify."""
    ks = _keys(keys)
    return source.join(target.select(*ks).filter(_no_null(ks)), ks, "left_anti").select(*source.columns)


def scd1_merge(target: DataFrame, source: DataFrame, keys: str | Sequence[str] = "order_id") -> DataFrame:
    """Target rows the source does not touch, plus every source row.

    The source must already have the target's columns (see
    ``schema.align_to``). Only the source's keys are joined, so a small batch
    can be broadcast while the table streams through once.
    """
    ks = _keys(keys)
    untouched = target.join(source.select(*ks).filter(_no_null(ks)), ks, "left_anti").select(*target.columns)
    return untouched.unionByName(source.select(*target.columns))


def _null_salt(keys: list[str]) -> Column:
    """A unique value for each row whose key is NULL, NULL otherwise.

    Partitioning by (key, salt) puts every NULL-key row in a group of its own,
    so one window pass keeps all of them and they spread over all tasks
    instead of gathering under one NULL key.
    """
    return F.when(~_no_null(keys), F.monotonically_increasing_id())


def latest_per_key(rows: DataFrame, keys: str | Sequence[str] = "order_id",
                   order: Sequence[str] = ("sale_date",), tiebreak: Sequence[str] = ()) -> DataFrame:
    """Each non-NULL key's latest row by ``order``; rows with a NULL key all stay.

    One shuffle on the key and one window pass over the input.
    """
    ks = _keys(keys)
    ordering = [F.col(c).desc_nulls_last() for c in (*order, *tiebreak) if c in rows.columns]
    salted = rows.withColumn(_SALT, _null_salt(ks))
    w = Window.partitionBy(*ks, _SALT).orderBy(*ordering)
    # Spark would limit a row number before the shuffle as well, which sorts all rows once more and drops few.
    return salted.withColumn(_LATER, F.lag(F.lit(True)).over(w)).filter(F.col(_LATER).isNull()).drop(_LATER, _SALT)


def duplicate_keys(source: DataFrame, keys: str | Sequence[str] = "order_id") -> DataFrame:
    """Non-NULL keys that occur more than once: (*keys, n). A merge must refuse them."""
    ks = _keys(keys)
    return (source.filter(_no_null(ks)).groupBy(*ks).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def delivery_kinds(rows: DataFrame, key: str = "order_id", day: str = "sale_date",
                   compare: Sequence[str] = ()) -> DataFrame:
    """Classify every delivered row as an update or an insert of its day.

    Adds ``previous_day`` (the key's latest earlier day, NULL when none or
    when the key is NULL) and, when ``compare`` is given, ``changed``: whether
    any of those columns differs from that earlier row, NULLs counting as
    equal. One window over the key, ordered by day; NULL-key rows sit alone.
    """
    salted = rows.withColumn(_SALT, _null_salt([key]))
    w = Window.partitionBy(key, _SALT).orderBy(F.col(day))
    out = salted.withColumn("previous_day", F.lag(day).over(w))
    if compare:
        same = F.lit(True)
        for c in compare:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
        out = out.withColumn("changed", F.when(F.col("previous_day").isNotNull(), ~same))
    return out.drop(_SALT)
