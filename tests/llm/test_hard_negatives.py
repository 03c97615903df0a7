"""Hard negatives against a plain version that scores all pairs."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import hard_negatives as mining


def plain(rows, is_anchor, positives, negatives):
    whole = {i: (label, np.pad(np.floor(np.array(v, "f4").astype("f8") * 256).astype(int), (0, 8 - len(v)))) for i, v, label in rows}
    out = []
    for a in filter(is_anchor, whole):
        label, vector = whole[a]
        scores = sorted((-int(v @ vector), i) for i, (_, v) in whole.items() if i != a)
        for positive_score, positive in [s for s in scores if whole[s[1]][0] == label][:positives]:
            fit = [(s, i) for s, i in scores if whole[i][0] != label and -30 * positive_score <= -100 * s <= -90 * positive_score]
            out += [(a, positive, rank, i, -positive_score, -s) for rank, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 9)
    monkeypatch.setattr(mining, "ROWS", 30)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 7))
    rows = [(i, [float(x) for x in (centres[i % 12] + rng.choice([0, 0.3], 7)) * rng.choice([0.3, 1, -1])], i % 5) for i in range(500)]
    rows += [(500, [3.0], 1), (510, [], 2), (520, [1.0] * 8, 3)]
    odd = [(530, None, 1), (540, [None, 1.0], 1), (550, [float("nan")], 1), (560, [float("inf")], 2), (570, [1.0], None), (None, [9.0], 1)]
    frame = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id long, embedding array<float>, label int, rank string")
    found = mining.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = plain(rows, lambda i: i % 10 == 0, 3, 4)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected
    assert mining.hard_negatives(frame.limit(0), F.lit(True)).collect() == []


def test_bounds_hold_and_rule_out():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-300, 300, (40, 16)), np.sort(rng.integers(-300, 300, (60, 16)), axis=1)
    scores = a @ b.T
    low = np.quantile(scores, 0.97, axis=1)
    of_a, of_b = mining.candidates(mining.Summaries(a), mining.Summaries(b), low, np.full(40, np.inf))
    assert {*np.nonzero((scores >= low[:, None]).any(axis=0))[0]} <= {*of_b}
    far = mining.candidates(mining.Summaries(np.abs(a)), mining.Summaries(np.abs(b)), np.full(40, -np.inf), np.full(40, -1.0))
    assert not len(far[0]) and not len(far[1])
