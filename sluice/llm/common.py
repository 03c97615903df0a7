"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import work_dir

#: Words are what lies between these characters: a space, or U+0009 to U+000D.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: A lookup table of at most this many rows is sent to every executor; a larger one is joined by a shuffle.
LOOKUP_ROWS = 100_000


def text_of(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str) -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def kept(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and read it back from a table in the cluster's shared folder.

    Neither a second use nor a lost executor repeats the work above it. The
    table goes when the session's process ends.
    """
    spark, folder = frame.sparkSession, work_dir(frame.sparkSession, "kept")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    frame.write.parquet(f"{folder}/rows")
    return spark.read.schema(frame.schema).parquet(f"{folder}/rows")


def lookup(frame: DataFrame, entries: Column | None = None, most: int = LOOKUP_ROWS) -> DataFrame:
    """``frame`` (already kept) with a broadcast hint if it has at most ``most`` rows.

    Where rows hold lists, ``entries`` is their length, and the bound is ten
    times as many entries.
    """
    few = frame.limit(most + 1).count() <= most
    if few and entries is not None:
        few = (frame.agg(F.sum(entries)).first()[0] or 0) <= 10 * LOOKUP_ROWS
    return F.broadcast(frame) if few else frame


def shared(spark: SparkSession, thing: Any) -> Callable[[], Any]:
    """Broadcast an object's attributes; the function returned gives the object in a task.

    A Python worker loads them once, however many tasks it runs.
    """
    kind, held = type(thing), spark.sparkContext.broadcast(vars(thing))

    def there() -> Any:
        same = object.__new__(kind)
        same.__dict__ = held.value
        return same

    return there
