"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import kept


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, component), component being the smallest node reachable.

    Each turn hangs every node below its first neighbour and replaces nodes by
    what they hang below, until no link is left. Turns alternate between the
    nodes' own order, which folds stars at once, and a new random order, which
    folds long chains. A node may have any number of links: minima are combined
    before they are shuffled, and the joins can be split.
    Nodes are of any type that can be ordered. Links from a node to itself and
    links with a null end are ignored; repeated links count once.
    """
    a, b = F.col("a"), F.col("b")
    links = kept(links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
    found, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        if turn % 2 == 0:
            above = F.least(a, F.min("b"))
        else:
            place = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("place"), node.alias("node"))
            above = F.least(place(a), F.min(place(b)))["node"]
        step = kept(both.groupBy("a").agg(above.alias("above")))
        if found is None:
            found = step.select(F.col("a").alias("node"), F.col("above").alias("top"))
        else:
            found = kept(found.join(step, found["top"] == step["a"], "left").select("node", F.coalesce("above", "top").alias("top")))
        of_a = step.select("a", F.col("above").alias("top_a"))
        of_b = step.select(F.col("a").alias("b"), F.col("above").alias("top_b"))
        moved = links.join(of_a, "a").join(of_b, "b").where("top_a != top_b")
        links = kept(moved.select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct())
        turn += 1
    if found is None:
        return links.select(a.alias("node"), b.alias("component"))
    first = found.groupBy("top").agg(F.min("node").alias("component"))
    return found.join(first, "top").select("node", "component")
