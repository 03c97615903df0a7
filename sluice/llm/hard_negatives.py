"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

A vector is cut into segments of neighbouring components, of which the mean and
the deviation are stored. The means' products plus or minus the deviations'
products bound an inner product from both sides. A search starts with one
segment for the whole vector, halves the segments as long as bounds can still
rule out anchors or rows, and computes exact scores for what is left. Anchors
are taken in blocks of bounded size, rows are dealt to tasks once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import kept
from sluice.llm.topk import LEAST, matrix, products, whole

#: Anchors of a block, and rows that a task compares with them at a time.
BLOCK = 20_000
ROWS = 1_000

#: Numbers of segments that a vector is cut into, one after the other.
SEGMENTS = (1, 2, 4, 8)


class Summaries:
    """Integer vectors with each segment's mean and deviation, both times the root of its length."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        width = -(-vectors.shape[1] // SEGMENTS[-1]) * SEGMENTS[-1]
        padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))).astype("f8")
        for n in SEGMENTS if width else ():
            parts = padded.reshape(len(vectors), n, width // n)
            root = np.sqrt(width // n)
            self.levels.append((parts.mean(axis=2) * root, parts.std(axis=2) * root))


def candidates(a: Summaries, b: Summaries, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows of ``a`` and ``b`` of which any pair may score from ``low`` to ``high``, given for each of ``a``."""
    of_a, of_b = np.arange(len(a.vectors)), np.arange(len(b.vectors))
    for (mean_a, apart_a), (mean_b, apart_b) in zip(a.levels, b.levels):
        middle, reach = mean_a[of_a] @ mean_b[of_b].T, apart_a[of_a] @ apart_b[of_b].T
        slack = 1e-9 * (np.abs(middle) + reach) + 1e-3
        may = (middle + reach + slack >= low[of_a, None]) & (middle - reach - slack <= high[of_a, None])
        of_a, of_b = of_a[may.any(axis=1)], of_b[may.any(axis=0)]
    return of_a, of_b


class Ranked:
    """The k highest scores from ``low`` to ``high`` of each place; of equal scores the smaller ids."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.found = np.empty((3, 0), "i8")  # place, score, id

    def offer(self, places: np.ndarray, scores: np.ndarray, fit: np.ndarray, ids: np.ndarray) -> None:
        """Scores of some places (rows) with the ids (columns), as far as they ``fit``."""
        fit = fit & (scores >= self.low[places, None]) & (scores <= self.high[places, None])
        if len(ids) > self.k:
            fit &= scores >= np.partition(np.where(fit, scores, LEAST), -self.k, axis=1)[:, -self.k, None]
        place, column = np.nonzero(fit)
        rows = np.c_[self.found, [places[place], scores[place, column], ids[column]]] if len(place) else self.found
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]][: rows.shape[1]])
        rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.r_[first, rows.shape[1]]))
        last = rows[:, rank == self.k - 1]
        self.low[last[0]] = last[1]
        self.found = rows[:, rank < self.k]


def search(vectors: DataFrame, anchors: pa.Table, bounds: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """Rows (place, score, id): each task's ``k`` best for every place, a row (anchor's number, low, high) of ``bounds``.

    They have the anchor's label, or all another one.
    """
    column = lambda name: anchors.column(name).combine_chunks()
    ids, labels = column("id").to_numpy(), column("label").to_numpy()
    shared = vectors.sparkSession.sparkContext.broadcast((ids, labels, matrix(column("vector")), bounds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, rows, (anchor, low, high) = shared.value
        asked, ranked = Summaries(rows), Ranked(low, high, k)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            vector = matrix(batch.column("vector"), rows.shape[1])
            given_ids, given_labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            if vector.shape[1] > rows.shape[1]:
                vector = vector[:, : rows.shape[1]]  # what an anchor lacks counts as zeros
            given = Summaries(vector)
            least, most = np.full(len(ids), np.inf), np.full(len(ids), -np.inf)
            np.minimum.at(least, anchor, ranked.low)
            np.maximum.at(most, anchor, ranked.high)
            of_asked, of_given = candidates(asked, given, least, most)
            for part in np.array_split(of_asked, len(of_asked) // 1_000 + 1):
                scores = products(rows[part], vector[of_given])
                fit = ((labels[part, None] == given_labels[of_given]) == same_label) & (ids[part, None] != given_ids[of_given])
                number = np.full(len(ids), -1)
                number[part] = np.arange(len(part))
                places = np.flatnonzero(number[anchor] >= 0)
                if len(places) and len(of_given):
                    ranked.offer(places, scores[number[anchor[places]]], fit[number[anchor[places]]], given_ids[of_given])
        yield pa.RecordBatch.from_arrays([pa.array(values) for values in ranked.found], ["place", "score", "id"])

    found = vectors.select("id", "label", "vector").mapInArrow(run, "place long, score long, id long")
    best = Window.partitionBy("place").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each row where ``anchors`` holds and each of its positives, the best rows of other labels in a range of scores.

    A score is the inner product with the anchor, each component x taken as
    floor(scale * x). Positives are the ``positives`` other rows of the
    anchor's label with the highest scores. Negatives have another label and
    score from ``low`` to ``high`` percent of the positive; so a positive below
    zero has none. Of equal scores the smaller id comes first. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id or label, and vectors that are null or hold a null or
    non-finite component, take no part. Shorter vectors count as ending in
    zeros. Rows that repeat an id are ranked each by itself, but only one is an
    anchor, and none is compared with its own id. Other columns are not read.
    No rows give none.
    """
    spark, component = vectors.sparkSession, lambda x: F.floor(x.cast("double") * scale).cast("long")
    given = vectors.where(whole(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    given = given.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.transform(vector_col, component).alias("vector"), anchors.alias("asked"))
    given = kept(given.repartition(2 * spark.sparkContext.defaultParallelism, "id"))
    blocks, found = -(-given.where("asked").count() // BLOCK), None
    for block in range(blocks):
        part = given.where("asked").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        ids, n = part.column("id").to_numpy(), part.num_rows
        if not n:
            continue
        any_score = np.array([np.arange(n), np.full(n, LEAST), np.full(n, -(LEAST + 1))])
        best = search(given, part, any_score, positives, True).toArrow()
        anchor, score, positive = (best.column(name).to_numpy() for name in ("place", "score", "id"))
        bounds = np.array([anchor, -(-low * score // 100), high * score // 100])
        pairs = pa.table({"place": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
        mined = search(given, part, bounds, negatives, False).join(F.broadcast(spark.createDataFrame(pairs)), "place")
        mined = kept(mined.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
        found = mined if found is None else found.union(mined)
    if found is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return found
