"""A trie of conversations: which of them begin with the same turns, and what sharing these would save.

Equal conversations are folded first. Each that is left becomes rows of turn-id
columns, one row for every eight turns, and ROLLUP over the columns aggregates
all prefixes together. Longer conversations go on in further rows, which the
node that the row before leads to keeps apart. A node's key is the exclusive or
of the digests of its turns and their places, so that a prefix and its parent
are known without walking down the trie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import kept, lookup

#: Turn-id columns of a row.
TURNS = 8

#: Rows of one conversation that a task orders; longer ones are cut into stretches.
STRETCH = 4_096

#: Parents with more children are few, and joined apart from the others.
MANY_CHILDREN = 10_000

#: Conversation ids of a node that are joined to one text at a time.
LISTED = 10_000


class Trie(NamedTuple):
    #: One row per node: high and low (its key), depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.
    nodes: DataFrame
    #: One row per conversation: conv_id, and high and low of the node that it ends at.
    ends: DataFrame


def adding_earlier(rows: DataFrame, stretch: Column, order: list[Column], join: Callable, combine: Callable, **values: Column) -> DataFrame:
    """``rows`` with columns that ``join`` the values of a conversation's earlier rows.

    ``stretch`` grows with ``order``. Rows are ordered in each stretch only, so
    that no task must order a long conversation.
    """
    up_to = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    within, across = up_to(Window.partitionBy("conv", "stretch").orderBy(*order)), up_to(Window.partitionBy("conv").orderBy("stretch"))
    rows = rows.withColumn("stretch", stretch)
    totals = rows.groupBy("conv", "stretch").agg(*(join(value).alias(f"{name}_before") for name, value in values.items()))
    totals = totals.withColumns({f"{name}_before": join(f"{name}_before").over(across) for name in values})
    both = rows.withColumns({name: join(value).over(within) for name, value in values.items()}).join(totals, ["conv", "stretch"])
    either = lambda name: F.coalesce(combine(F.col(name), F.col(f"{name}_before")), name, f"{name}_before", F.lit(0))
    return both.withColumns({name: either(name) for name in values}).drop("stretch", *(f"{name}_before" for name in values))


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows (conv, place, role, text): each conversation's turns counted from 1.

    Turns without a number come first. Those of one number are ordered by role
    and text; repeated ones all count. A null role or text becomes empty.
    """
    filled = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = adding_earlier(rows.where("conv is not null"), stretch, order, F.sum, lambda a, b: a + b, place=F.lit(1))
    return rows.select("conv", (F.col("place") + 1).alias("place"), "role", "text")


def turn_rows(turns: DataFrame) -> DataFrame:
    """Rows (conv, part, high, low, t1 ... t8): a conversation's turn ids, and the key of the node before them."""
    lane = lambda i: F.xxhash64(F.lit(i), "place", "role", "text")
    turn = F.struct(lane(0).alias("high"), lane(1).alias("low"), F.length("text").cast("long").alias("chars"))
    part, column = F.floor((F.col("place") - 1) / TURNS), (F.col("place") - 1) % TURNS
    rows = turns.select("conv", part.alias("part"), column.alias("column"), turn.alias("turn"))
    columns = [F.max(F.when(F.col("column") == i, F.col("turn"))).alias(f"t{i + 1}") for i in range(TURNS)]
    lanes = [F.bit_xor(F.col("turn")[lane]).alias(f"own_{lane}") for lane in ("high", "low")]
    rows = rows.groupBy("conv", "part").agg(*columns, *lanes)
    either = lambda a, b: a.bitwiseXOR(b)
    return adding_earlier(rows, F.floor(F.col("part") / STRETCH), [F.col("part")], F.bit_xor, either, high=F.col("own_high"), low=F.col("own_low"))


def prefixes(rows: DataFrame, at: list[Column], **values: Column) -> DataFrame:
    """One row per node but the root: its key, its parent's, its depth, the length of its last text, and aggregates.

    ``at`` holds, for each turn column, the aggregate of prefixes that end there.
    """
    columns = [f"t{i + 1}" for i in range(TURNS)]
    ends_here = [F.struct(value).alias(f"at{i}") for i, value in enumerate(at)]
    found = rows.rollup("part", "high", "low", *columns).agg(F.grouping_id().alias("set"), *ends_here, *(value.alias(name) for name, value in values.items()))
    # A prefix of n turn columns leaves TURNS - n of them out, each of which sets a bit.
    n = TURNS - F.bit_count("set")
    last = F.get(F.array(*columns), n - 1)
    key = lambda lane: reduce(Column.bitwiseXOR, (F.coalesce(F.col(c)[lane], F.lit(0)) for c in columns), F.col(lane))
    found = found.withColumns({"n": n, "last": last}).where("n > 0 and last is not null")
    values_at = [F.get(F.array(*(F.col(f"at{i}") for i in range(TURNS))), F.col("n") - 1).alias("at")] if at else []
    parent = [key(lane).bitwiseXOR(F.col("last")[lane]).alias(f"parent_{lane}") for lane in ("high", "low")]
    return found.select(key("high").alias("high"), key("low").alias("low"), *parent, (F.col("part") * TURNS + F.col("n")).alias("depth"), F.col("last.chars").alias("chars"), *values_at, *values)


def subtree_sums(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """(high, low, n_leaves, saved_tokens) of each node but the root, its subtree taken together.

    What a node counts is laid on the path of its smallest conversation. The sum
    of a subtree is then that of the paths through its top, from there on.
    """
    place = F.col("depth") - 1
    own = F.struct(F.col("leaf").cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    laid = nodes.select(F.col("conv_id").alias("conv"), F.floor(place / TURNS).alias("part"), (place % TURNS).alias("column"), own.alias("own"))
    names = ["leaves", "saved"]
    sums = [F.sum(F.when(F.col("column") >= i, F.col("own")[name])).alias(f"{name}{i}") for name in names for i in range(TURNS)]
    joined = rows.join(laid.groupBy("conv", "part").agg(*sums), ["conv", "part"], "left").fillna(0)
    later = adding_earlier(joined, F.floor(-F.col("part") / STRETCH), [-F.col("part")], F.sum, lambda a, b: a + b, leaves=F.col("leaves0"), saved=F.col("saved0"))
    through = [F.struct(*(F.sum(F.col(name) + F.col(f"{name}{i}")).alias(name) for name in names)) for i in range(TURNS)]
    return prefixes(later, through).select("high", "low", F.col("at")["col1"]["leaves"].alias("n_leaves"), F.col("at")["col1"]["saved"].alias("saved_tokens"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; the many children of one parent never meet in one task."""
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > MANY_CHILDREN
    large, key = lookup(kept(parents.where(many).drop("n_children"))), ["parent_high", "parent_low"]
    rest = nodes.join(large.drop("parent_conv_id"), key, "left_anti").join(parents.where(~many).drop("n_children"), key, "left")
    return rest.unionByName(nodes.join(large, key))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations, see ``Trie``.

    A node stands for a sequence of turns (role, text) that conversations begin
    with; the root, of depth 0, for none. ``conv_id`` is the smallest of them,
    ``n_convs`` their number. Over a node's subtree, itself included, ``n_leaves``
    counts nodes without children, and ``saved_tokens`` the characters of texts
    that need not be repeated if each node is stored once.

    ``conversations`` may name ids in the column ``conv_col`` that have no turns.
    ``ordered_turns`` says how turns are ordered. Rows without a conversation id
    are left out. Conversations and texts may be of any length. Other columns
    are not read. Without conversations there are no nodes.
    """
    ordered = kept(ordered_turns(turns, conv_col, turn_col, role_col, text_col))
    rows = kept(turn_rows(ordered))
    lane = lambda name: F.bit_xor(f"own_{name}").alias(name)
    ends = rows.groupBy("conv").agg(lane("high"), lane("low"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null").distinct()
        ends = ends.union(ids.join(ends, "conv", "left_anti").select("conv", F.lit(0), F.lit(0)))
    ends = kept(ends)
    distinct = ends.groupBy("high", "low").agg(F.min("conv").alias("conv"), F.count("*").alias("copies")).select("conv", "copies")
    rows = kept(rows.drop("own_high", "own_low").join(distinct, "conv"))
    nodes = kept(prefixes(rows, [], conv_id=F.min("conv"), n_convs=F.sum("copies")))
    children = nodes.groupBy(F.col("parent_high").alias("high"), F.col("parent_low").alias("low")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["high", "low"], "left").withColumn("leaf", F.col("n_children").isNull()).fillna(0, ["n_children"])
    nodes = kept(nodes)
    nodes = kept(nodes.join(subtree_sums(rows, nodes), ["high", "low"]).drop("leaf", "chars"))
    top = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = ends.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").join(F.broadcast(top))
    root = root.withColumns({"high": F.lit(0), "low": F.lit(0), "depth": F.lit(0), "n_leaves": F.coalesce("n_leaves", F.lit(1)), "saved_tokens": F.coalesce("saved_tokens", F.lit(0))})
    nodes = with_parents(kept(nodes.unionByName(root, allowMissingColumns=True)))
    return Trie(nodes.drop("parent_high", "parent_low"), ends.withColumnRenamed("conv", "conv_id"))


def end_digests(trie: Trie) -> DataFrame:
    """The trie's nodes with ``ends_sha256``: the SHA-256 of the ids, joined by commas in order, that end at a node.

    Ids are joined in bounded stretches, which the digest takes in one by one.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    listed = trie.ends.groupBy("high", "low", F.floor(F.col("conv_id") / LISTED).alias("stretch")).agg(ids.alias("ids"))
    dealt = listed.repartition("high", "low").sortWithinPartitions("high", "low", "stretch")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for high, low, ids in zip(*(batch.column(name).to_pylist() for name in ("high", "low", "ids"))):
                if key == (high, low):
                    state.update(f",{ids}".encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (high, low), sha256(ids.encode())
            yield rows_of(done)
        yield rows_of([(*key, state.hexdigest())] if key else [])

    def rows_of(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ("i8", "i8", "string"))], ["high", "low", "ends_sha256"])

    found = dealt.mapInArrow(digest, "high long, low long, ends_sha256 string")
    return trie.nodes.join(found, ["high", "low"], "left").fillna(sha256().hexdigest(), ["ends_sha256"])
