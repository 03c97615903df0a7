"""The trie of conversations against a plain version that walks all prefixes."""

import random
from hashlib import sha256

from sluice.llm import prefix_trie as tries

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    """The nodes of {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            up = node[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up], saved[up] = leaves.get(up, 0) + leaves[node], saved.get(up, 0) + saved[node]
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children.get(node, 0), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_all_prefixes(spark, monkeypatch):
    for name, value in {"STRETCH": 3, "MANY_CHILDREN": 4, "LISTED": 5}.items():
        monkeypatch.setattr(tries, name, value)
    rng = random.Random(3)
    # Made-up turns: few different ones, so that conversations share beginnings.
    given = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "é"]) * rng.randrange(1, 3)) for _ in range(rng.choice([1, 2, 3, 9]))] for c in range(60)}
    given |= {c: given[7] for c in range(100, 130)} | {200 + i: [("user", "x")] * (40 + i) for i in range(3)} | {-5: [("", ""), ("user", "z")]}
    rows = [(c, i, role or None, text or None, "clash") for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    rows += [(300, None, "user", "first", ""), (300, 2, "b", "same", ""), (300, 2, "a", "same", ""), (300, 2, "a", "same", ""), (None, 1, "user", "lost", "")]
    given[300] = [("user", "first"), ("a", "same"), ("a", "same"), ("b", "same")]
    given |= {400: [], 401: []}
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    everyone = spark.createDataFrame([(c,) for c in given], "conv_id long")
    found = tries.end_digests(tries.prefix_trie(frame, everyone)).select(*COLUMNS).collect()
    assert sorted(map(tuple, found), key=repr) == plain(given)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tries.end_digests(tries.prefix_trie(none)).collect() == []
    found = tries.end_digests(tries.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long"))).select(*COLUMNS)
    assert [tuple(r) for r in found.collect()] == plain({3: [], 4: []})
