"""Mix sources to target weights.

The mix consists of blocks of equally many words. They are dealt to the
sources by the Sainte-Lague method: the next block goes to the highest quotient
of target and 2 n + 1, n being the blocks a source has. A source's documents
are in a seeded order, which is cut into shards; each shard gets a whole number
of the source's blocks by its size, and what rounding takes from one the next
one gets. A shard's blocks are taken in the seeded order, again from the start
where it has too few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import kept, lookup, word_count

#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (1, 2, 3)

#: No document is taken more often than this.
MOST_REPEATS = 3

#: Words of a block. Blocks are smaller where a source's target is under 50 of them, so that all targets are met.
BLOCK_WORDS = 100

#: Documents that a shard of a source holds about; thin sources have few shards.
SHARD_DOCS = 5_000


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """From (source, source_size) to the same with ``target``, the words to take.

    Targets share the sum of all sizes by weight. None exceeds ``MOST_REPEATS``
    times its source; what a source can't use is shared by the others by
    weight. The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = MOST_REPEATS * F.col("source_size")
    # The sources that run out first come first; the level is the words per weight that remain for the others.
    ordered = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shared = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    rows = sources.withColumn("weight", weight).withColumn("level", (total - before) / shared)
    level = F.min(F.when(F.col("level") * F.col("weight") < most, F.struct(most / F.col("weight"), F.col("level").alias("level")))).over(Window.partitionBy())["level"]
    return rows.withColumn("target", F.least(most.cast("double"), F.coalesce(level * F.col("weight"), most.cast("double")))).drop("weight", "level")


def block_quotas(cells: DataFrame, blocks: int) -> DataFrame:
    """From (shard, source, share) to the same with ``quota``: whole blocks, ``blocks`` a shard in all.

    A source's quota can't be far from its share, so only the quotients of its
    last few possible blocks compete; all before them are won in any case.
    """
    shard = Window.partitionBy("shard")
    exact = F.try_divide("share", F.sum("share").over(shard)) * blocks
    cells = cells.withColumn("exact", exact).where("exact is not null").withColumn("width", F.col("exact") * F.count("*").over(shard) / (2 * blocks) + 1.5)
    low = F.greatest(F.lit(0), F.floor(F.col("exact") - F.col("width"))).cast("long")
    cells = cells.withColumn("low", low).withColumn("rest", blocks - F.sum("low").over(shard))
    steps = F.sequence("low", F.ceil(F.col("exact") + F.col("width")).cast("long"))
    seats = cells.withColumn("n", F.explode(steps))
    order = Window.partitionBy("shard").orderBy((F.col("share") / (2 * F.col("n") + 1)).desc(), F.col("source").asc_nulls_last(), "n")
    won = seats.withColumn("won", (F.row_number().over(order) <= F.col("rest")).cast("long"))
    return won.groupBy("shard", "source").agg((F.first("low") + F.sum("won")).alias("quota"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """One row per document: its id, ``size`` (words), ``source_size``, ``target`` (its source's) and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: none, a part, or up to ``MOST_REPEATS`` times its size. Documents
    without a source form a source of their own. Null and empty texts have the
    size 0 and are never taken. Repeated rows are each taken by themselves.
    Other columns are not read. No documents give no rows. The same rows and
    seed give the same mix.
    """
    sized = kept(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")))
    wanted = kept(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))))
    total, least = wanted.agg(F.sum("source_size"), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    block = max(1, min(BLOCK_WORDS, int(least or 0) // 50))
    quotas = block_quotas(wanted.select(F.lit(0).alias("shard"), "source", F.col("target").alias("share")), max(round((total or 0) / block), 1))
    quotas = quotas.select(F.col("source").alias("_source"), F.col("quota").alias("source_quota"))
    shards = (1 + F.floor(F.col("rows") / SHARD_DOCS)).alias("shards")
    wanted = wanted.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left").select(F.col("source").alias("_source"), "source_size", "target", F.coalesce("source_quota", F.lit(0)).alias("source_quota"), shards)
    # The shard grows with the draw, by which the words of a shard are in order.
    draw = F.xxhash64(F.lit(seed), "id")
    sized = sized.withColumn("draw", draw).join(lookup(kept(wanted.select("_source", "shards").where("shards > 1"))), F.col("source").eqNullSafe(F.col("_source")), "left")
    sized = sized.withColumn("shard", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.coalesce("shards", F.lit(1)))).drop("_source", "shards")
    cells = sized.groupBy("shard", "source").agg(F.sum("size").alias("cell_size")).join(wanted, F.col("source").eqNullSafe(F.col("_source")))
    # A source's blocks are rounded over all shards up to this one, so that what one shard lacks the next one gets.
    up_to = F.sum("cell_size").over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    blocks = lambda words: F.round(F.coalesce(F.try_divide(F.col("source_quota") * words, "source_size"), F.lit(0))).cast("long")
    words = F.least((blocks(up_to) - blocks(up_to - F.col("cell_size"))) * block, MOST_REPEATS * F.col("cell_size"))
    cells = lookup(kept(cells.select(F.col("shard").alias("_shard"), "_source", "source_size", "target", "cell_size", words.alias("words"))))
    before = F.sum("size").over(Window.partitionBy("shard", "source").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    same = (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source"))
    rounds = F.when(F.col("cell_size") > 0, F.floor(F.col("words") / F.col("cell_size"))).otherwise(0)
    last = F.col("words") - F.col("rounds") * F.col("cell_size") - F.coalesce("before", F.lit(0))
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last))
    mixed = sized.withColumn("before", before).join(cells, same).withColumn("rounds", rounds)
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))
