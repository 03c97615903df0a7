"""Exact search for the vectors with the highest inner products.

Every task keeps its vectors in ball trees. A ball's centre and radius bound
the inner products in it, so a search visits the more promising half first and
skips a ball once k better vectors are known. The k-th score so far is shared
by all trees of a task and starts from a sample that every task gets.
Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import kept

#: Queries of a block, vectors of a task's tree and of its leaves, and vectors that the first k-th scores come from.
BLOCK = 20_000
TREE = 10_000
LEAF = 500
SAMPLE = 2_000

LEAST = np.iinfo("i8").min


def matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    ends = np.r_[0, np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))].astype("i8")
    lengths = np.diff(ends)
    out = np.zeros((len(vectors), max(width, lengths.max(initial=0))), "i8")
    rows = np.repeat(np.arange(len(vectors)), lengths)
    out[rows, np.arange(len(rows)) - ends[rows]] = vectors.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows, in floating point where that is exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53
    return (a.astype("f8") @ b.T.astype("f8")).astype("i8") if exact else a @ b.T


class Best:
    """The k best (score, vector id) of each query; of equal scores the smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors.astype("f8") ** 2).sum(axis=1))
        #: Scores below this can't be among the k best of a query.
        self.least = np.full(len(ids), LEAST) if least is None else least.copy()
        self.found = np.empty((3, 0), "i8")  # query, score, vector id

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors[queries], vectors)
        good = (scores >= self.least[queries, None]) & (ids != self.ids[queries, None])
        if len(ids) > self.k:
            good &= scores >= np.partition(np.where(good, scores, LEAST), -self.k, axis=1)[:, -self.k, None]
        query, vector = np.nonzero(good)
        if not len(query):
            return
        asked = np.zeros(len(self.ids), bool)
        asked[queries[query]] = True
        old = asked[self.found[0]]
        rows = np.c_[self.found[:, old], [queries[query], scores[query, vector], ids[vector]]]
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
        place = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.r_[first, rows.shape[1]]))
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[1])
        self.found = np.c_[self.found[:, ~old], rows[:, place < self.k]]


class BallTree:
    """Vectors in nested balls; searched for all queries of a block together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        real = vectors.astype("f8")
        self.centre = real.mean(axis=0)
        away = np.sqrt(((real - self.centre) ** 2).sum(axis=1))
        self.radius, self.halves = away.max(), []
        if len(ids) > LEAF and self.radius > 0:
            far = real[away.argmax()]
            other = real[((real - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(real @ (other - far), kind="stable")
            self.halves = [BallTree(ids[part], vectors[part]) for part in np.array_split(order, 2)]

    def bound(self, best: Best, queries: np.ndarray) -> np.ndarray:
        """No vector of the ball has a higher inner product."""
        width = min(len(self.centre), best.vectors.shape[1])
        norms, centre = best.norms[queries], np.linalg.norm(self.centre)
        rounding = 1e-9 * norms * (self.radius + centre) + 1e-6
        return best.vectors[queries, :width] @ self.centre[:width] + norms * self.radius + rounding

    def search(self, best: Best, queries: np.ndarray) -> None:
        queries = queries[self.bound(best, queries) >= best.least[queries]]
        if not len(queries):
            return
        if not self.halves:
            for part in np.array_split(queries, len(queries) * len(self.ids) // 5_000_000 + 1):
                best.offer(part, self.ids, self.vectors)
            return
        a, b = self.halves
        first = a.bound(best, queries) >= b.bound(best, queries)
        for half, part in ((a, first), (b, ~first), (b, first), (a, ~first)):
            half.search(best, queries[part])


def whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(False))


def top_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``queries`` holds, the ``k`` other rows with the highest scores.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the inner
    product of the vectors, each component x taken as floor(scale * x). Of equal
    scores the smaller id comes first. Vectors that are null or hold a null or
    non-finite component take no part; shorter vectors count as ending in
    zeros. A row is never its own neighbour, nor are others of the same id.
    Other columns are not read. Too few rows give shorter lists, none give none.
    """
    component = lambda x: F.floor(x.cast("double") * scale).cast("long")
    given = vectors.where(whole(F.col(vector_col)) & F.col(id_col).isNotNull())
    asked = queries.alias("asked")
    given = kept(given.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, component).alias("vector"), asked))
    n, n_asked = given.agg(F.count("*"), F.count_if("asked")).first()
    sampled = given.where(F.pmod(F.xxhash64("id"), F.lit(max(n, 1))) < SAMPLE).select("id", "vector").toArrow() if n else None
    blocks, dealt = -(-n_asked // BLOCK), given.select("id", "vector").repartition(1 + n // TREE)
    found = []
    for block in range(blocks):
        part = given.where("asked").where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)) == block).dropDuplicates(["id"]).select("id", "vector").toArrow()
        if part.num_rows:
            found.append(kept(search_block(dealt, part, sampled, k)))
    if not found:
        return given.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_block(vectors: DataFrame, asked: pa.Table, sampled: pa.Table, k: int) -> DataFrame:
    """The best rows of each task for the queries ``asked``: (query_id, vec_id, score)."""
    column = lambda table, i: table.column(i).combine_chunks()
    ids, rows = column(asked, 0).to_numpy(), matrix(column(asked, 1))
    start = Best(ids, rows, k)
    if sampled.num_rows:
        BallTree(column(sampled, 0).to_numpy(), matrix(column(sampled, 1))).search(start, np.arange(len(ids)))
    shared = vectors.sparkSession.sparkContext.broadcast((ids, rows, start.least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, least = shared.value
        best, held = Best(ids, rows, k, least), []

        def search() -> None:
            table = pa.Table.from_batches(held)
            BallTree(column(table, 0).to_numpy(), matrix(column(table, 1))).search(best, np.arange(len(ids)))
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TREE:
                search()
        if held and sum(b.num_rows for b in held):
            search()
        query, score, vector = best.found
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vector), pa.array(score)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")
