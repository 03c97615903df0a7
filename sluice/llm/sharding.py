"""Put documents into shards of near equal bytes without parting equal texts.

Texts fall into groups by their digest, a fixed number of them, and groups stay
whole. Shards are runs of consecutive groups. The smallest capacity that lets
the groups fit into the shards is found by binary search, filling shards
greedily for each capacity tried; the runs are then cut as evenly as that
capacity allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import kept, lookup, text_of

#: Groups that all texts fall into. Their sizes are all that reaches the driver.
GROUPS = 65_536

#: Bytes that a stored document takes besides its text.
ROW_BYTES = 8

#: Rows that one task numbers about.
NUMBERED_ROWS = 100_000


def reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """How far a shard that begins at group ``start`` gets; ends[i]: bytes before group i."""
    return int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1


def fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    at = 0
    for _ in range(shards):
        at = reach(ends, at, capacity)
    return at == len(ends) - 1


def cut_evenly(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard but the first begins, so that the largest is as small as can be."""
    ends = np.r_[0, np.cumsum(sizes)]
    low, high = int(max(sizes.max(), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, shards, middle) else (middle + 1, high)
    earliest = [len(sizes)]  # of each cut, from the last: where the rest still fits behind it
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low)))
    cuts, at = [], 0
    for k, first in enumerate(reversed(earliest[1:]), 1):
        even = ends[-1] * k / shards
        near = int(np.searchsorted(ends, even))
        near -= near > 0 and even - ends[near - 1] < ends[near] - even
        at = min(max(near, first, at), reach(ends, at, low))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's bytes and ``ROW_BYTES``. Slots number a shard's
    documents from 0 without gaps. Null texts count as empty ones and stay with
    them. Repeated rows are separate documents with equal texts. Other columns
    are not read. No documents give no rows; with few documents shards can be empty.
    """
    text = text_of(text_col)
    sized = kept(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
    ))
    groups = sized.groupBy("group").agg(F.sum("size"), F.count("*")).collect()  # GROUPS rows at most
    sizes = np.zeros(GROUPS, "i8")
    for group, size, _ in groups:
        sizes[group] = size
    cuts = cut_evenly(sizes, shards)
    shard = F.aggregate(F.array(*map(F.lit, cuts)), F.lit(0), lambda n, cut: n + (F.col("group") >= cut).cast("int")) if cuts else F.lit(0)
    # Rows are numbered in parts that ids are dealt out to evenly, whatever their texts.
    parts = 1 + sum(rows for *_, rows in groups) // (shards * NUMBERED_ROWS)
    sized = sized.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    counts = sized.groupBy("shard", "part").count()
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = lookup(kept(counts.select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))))
    row = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")) - 1
    slotted = sized.withColumn("row", row).join(starts, ["shard", "part"])
    return slotted.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("row")).cast("long").alias("slot"))
