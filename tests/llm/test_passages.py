"""Removal of repeated passages against a plain version that compares all of them."""

import random

from sluice.llm import passages


def plain(rows, n):
    """What ``without_repeated_passages`` returns, from a dictionary of every passage."""
    words = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, w in words:
        for at in range(len(w) - n + 1 if i is not None else 0):
            key = tuple(w[at : at + n])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - n + 1 if i is not None else 0):
            if first[tuple(w[at : at + n])] < i:
                gone.update(range(at, at + n))
        out.append((i, len(w), len(gone), b" ".join(x for at, x in enumerate(w) if at not in gone).decode()))
    return sorted(out, key=repr)


def texts(seed):
    """Made-up texts that quote stretches of each other, some with a word changed."""
    rng = random.Random(seed)
    out = []
    for _ in range(150):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.choice([0, 5, 30, 80]))]
        for _ in range(rng.randrange(3) if out else 0):
            source = rng.choice(out)
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(5, 60)]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "changed"
        out.append(words)
    return [rng.choice([" ", "\n", " \t "]).join(w) for w in out]


def test_all_repeated_passages_go(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 5_000)
    given = texts(1)
    rows = [*enumerate(given), (900, given[70]), (901, given[70]), (3, given[5]), (7, given[7]), (None, given[9]), (902, None), (903, ""), (904, "same " * 3000), (905, "same " * 200), (906, "é x " * 40), (907, "é x " * 30)]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, starts string").repartition(5)
    found = passages.without_repeated_passages(frame, passage=20, phrase=5).collect()
    expected = plain(rows, 20)
    assert sum(row[2] for row in expected) > 1000
    assert sorted(map(tuple, found), key=repr) == expected
    assert passages.without_repeated_passages(frame.limit(0)).collect() == []


def test_ids_may_be_text(spark):
    rows = [("b", "one two three four five six"), ("a", "zero two three four five"), ("c", "six")]
    frame = spark.createDataFrame(rows, "text_id string, body string")
    found = passages.without_repeated_passages(frame, "text_id", "body", passage=4, phrase=2)
    assert sorted(map(tuple, found.collect())) == plain(rows, 4)


def test_repeated_passages_are_not_sent_to_every_executor(spark):
    frame = spark.createDataFrame([(1, "one two three four five"), (2, "one two three four six")], "doc_id long, text string")
    found = passages.without_repeated_passages(frame, passage=4, phrase=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [id" in plan and "BroadcastHashJoin [id" not in plan
    assert sorted(row.n_removed for row in found.collect()) == [0, 4]
