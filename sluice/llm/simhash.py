"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Equal fingerprints are folded first. Two 64-bit fingerprints that differ in at
most r bits agree in full on some blocks of bits once these are cut into more
than r blocks, so fingerprints are dealt out by every such choice of blocks.
Each shard so made gets a BK-tree, in which a child hangs below its parent by
their integer Hamming distance, and a search follows only those edges that can
lead to fingerprints within the radius. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import kept
from sluice.llm.components import connected_components

#: Blocks of bits beyond the radius that a pair must share: more make smaller shards, but more of them.
SHARED_BLOCKS = 3

#: Pairs of fingerprint and tree node that one step of a search holds at most.
SEARCH_PAIRS = 2_000_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A to Z are lower-cased. A text with fewer words is one shingle. A bit is set
    if it is set in more than half of the shingles' XXH64 digests.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts)] if len(parts) < words else map(b" ".join, zip(*(parts[i:] for i in range(words))))
    digests = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(64, "i8")
    for part in np.array_split(digests, len(digests) // 65_536 + 1):
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > len(digests), bitorder="little").view("<u8")[0])


class BKTrees:
    """One BK-tree for each run of equal ``groups``; the first of a run is its root."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.values = values
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        self.roots = np.repeat(first, np.diff(np.r_[first, len(values)]))
        keys, children = [np.empty(0, "i8")], [np.empty(0, "i8")]
        rest = np.flatnonzero(self.roots != np.arange(len(values)))
        parents = self.roots[rest]
        while len(rest):  # all nodes of one depth at a time
            key = parents * 65 + np.bitwise_count(values[rest] ^ values[parents])
            key, place, group = np.unique(key, return_index=True, return_inverse=True)
            keys.append(key)
            children.append(rest[place])
            below = rest != rest[place][group]
            rest, parents = rest[below], rest[place][group][below]
        keys, children = np.concatenate(keys), np.concatenate(children)
        order = np.argsort(keys)
        self.keys, self.children = keys[order], children[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of one tree within the radius, in parts of bounded size."""
        todo = [(np.arange(len(self.values)), self.roots)]
        while todo:
            asked, nodes = todo.pop()
            if len(asked) > SEARCH_PAIRS:
                half = len(asked) // 2
                todo += [(asked[:half], nodes[:half]), (asked[half:], nodes[half:])]
                continue
            apart = np.bitwise_count(self.values[asked] ^ self.values[nodes]).astype("i8")
            hit = (apart <= radius) & (asked > nodes)
            yield asked[hit], nodes[hit]
            start = np.searchsorted(self.keys, nodes * 65 + np.maximum(apart - radius, 0))
            edges = np.searchsorted(self.keys, nodes * 65 + np.minimum(apart + radius, 64), "right") - start
            for part in np.array_split(np.arange(len(asked)), edges.sum() // SEARCH_PAIRS + 1):
                n = edges[part]
                if n.sum():
                    place = np.repeat(start[part] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
                    todo.append((np.repeat(asked[part], n), self.children[place]))


def join_sets(tops: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find over arrays: give all that the pairs connect the same smallest top, in place."""
    while len(a):
        of_a, of_b = tops[a], tops[b]
        low = np.minimum(of_a, of_b)
        np.minimum.at(tops, of_a, low)
        np.minimum.at(tops, of_b, low)
        while (tops[tops] != tops).any():
            tops[:] = tops[tops]
        apart = tops[a] != tops[b]
        a, b = a[apart], b[apart]


def links_within(radius: int):
    """For rows (shard, value) in order of shard: links that connect what is within the radius, at most one a row."""

    def of_shards(shards: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        same = np.r_[False, shards[1:] == shards[:-1]]
        shared = same | np.r_[same[1:], False]
        shards, values = shards[shared], values[shared]
        tops = np.arange(len(values))
        if len(values):
            for a, b in BKTrees(values, shards).near(radius):
                join_sets(tops, a, b)
        linked = tops != np.arange(len(values))
        return pa.RecordBatch.from_arrays([pa.array(values[tops[linked]].view("i8")), pa.array(values[linked].view("i8"))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, values = np.empty(0, "i8"), np.empty(0, "u8")
        for batch in batches:
            shards = np.r_[shards, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy().view("u8")]
            if len(shards):
                whole = np.searchsorted(shards, shards[-1])  # the last shard may go on in the next batch
                yield of_shards(shards[:whole], values[:whole])
                shards, values = shards[whole:], values[whole:]
        yield of_shards(shards, values)

    return run


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """From distinct fingerprints (value) to links (a, b) that connect all within the radius."""
    cuts = np.linspace(0, 64, radius + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [((1 << int(high)) - 1) ^ ((1 << int(low)) - 1) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*(F.xxhash64(F.lit(i), F.col("value").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    dealt = values.select(F.explode(shards).alias("shard"), "value").repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(links_within(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; the component is the smallest id that links lead to, itself included.
    Null texts and texts without words have the fingerprint 0 and are linked
    like others. Repeated rows are kept. Other columns are not read. No
    documents give no rows.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view("i8"))], ["id", "value"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = kept(given.mapInArrow(prints, f"id {given.schema['id'].dataType.simpleString()}, value long"))
    values = kept(found.groupBy("value").agg(F.min("id").alias("first_id")))
    parts = connected_components(near_links(values.select("value"), radius))
    values = values.join(parts, values["value"] == parts["node"], "left").select("value", "first_id", F.coalesce("component", "value").alias("top"))
    smallest = values.groupBy("top").agg(F.min("first_id").alias("component_id"))
    classes = values.join(smallest, "top").select("value", "component_id")
    hexed = F.lower(F.lpad(F.hex("value"), 16, "0"))
    return found.join(classes, "value").select(F.col("id").alias(id_col), hexed.alias("fingerprint"), "component_id")
