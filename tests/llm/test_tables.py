"""URL rules, vector search, components and the whole pipeline on small rows."""

import random

import numpy as np

import corpus_pipeline
from sluice.llm import components, topk, url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "a.net/e": "allow"}


def plain_verdict(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fit = [r for r in RULES if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    rule = max(fit, key=lambda r: (len(r), r.find("/")), default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_url_verdicts(spark):
    hosts = ["example.com", "www.Example.COM", "x.www.example.com", "notexample.com", "com", "b.a.net", "a.net", "net", "É.net", "x." * 5000 + "com", ""]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "", "a://b://") for host in hosts for path in ("", "/", "/en/", "/en", "/es/1?x=/en/", "#/en/", "?q://r/en/", "/e\nn/")]
    rows = list(enumerate([None, *urls]))
    frame = spark.createDataFrame([(i, url, "clash") for i, url in rows], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(frame, RULES.items()).collect()}
    assert found == {i: plain_verdict(url) for i, url in rows}
    assert url_filter.judge_urls(frame.limit(0), []).collect() == []
    assert {r.verdict for r in url_filter.judge_urls(frame, [], otherwise="block").collect()} == {"block"}


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: len(text))
    url_filter.write_digests([("a.b/", "block"), ("c.d/", "allow"), ("longer/", "block")], str(tmp_path / "rules"))
    assert list(url_filter.Digests(str(tmp_path / "rules")).find(["c.d/", "x.y/", "a.b/"])) == [(0, False), (2, True)]


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAF", 8)
    monkeypatch.setattr(topk, "SAMPLE", 30)
    monkeypatch.setattr(topk, "BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.choice([0.0, 0.5, -0.3, 1.1], 6) * (1 + i % 3)]) for i in range(400)]
    odd = [(400, None), (420, [None, 1.0]), (440, [float("nan")] * 6), (460, [float("inf")] * 6), (480, [9.0]), (500, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    found = topk.top_products(frame, topk.F.col("vec_id") % 20 == 0, k=9).collect()
    whole = {i: np.pad(np.floor(np.array(v, "f4").astype("f8") * 64).astype(int), (0, 6 - len(v))) for i, v in [*rows, odd[4], odd[5]]}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:9]
        expected += [(q, place, i, -score) for place, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_products(frame.limit(0), topk.F.col("vec_id") % 20 == 0).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    names = list(range(300))
    random.Random(5).shuffle(names)
    chain = list(zip(range(1000, 1200), range(1001, 1201)))
    shuffled = [(names[i], names[i + 1]) for i in range(99)]
    star = [(names[150], names[i]) for i in range(100, 200)]
    found = dict(components.connected_components(spark.createDataFrame([*chain, *shuffled, *star, *star, (5000, 5000)], "a long, b long")).collect())
    expected = {n: 1000 for n in range(1000, 1201)} | {n: min(names[:100]) for n in names[:100]} | {n: min(names[100:200]) for n in names[100:200]}
    assert found == expected


def text_of(seed: int, words: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(words))


def test_pipeline(spark, scratch):
    docs = [(i, text_of(i), "en", f"s{i % 2}", 1) for i in range(40)]
    odd = [(50, text_of(3), "en", "s0", 1), (51, "too short", None, None, None), (52, None, None, "s1", 1), (None, text_of(90), "en", None, None), (None, text_of(91), "en", None, None), (1, text_of(1), "en", "s1", 1)]
    spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    frame, counts = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, frame.withColumn("key", corpus_pipeline.F.lit("clash")), scratch).write.parquet(f"{scratch}/{number}")
        frame = spark.read.parquet(f"{scratch}/{number}")
        assert frame.columns == corpus_pipeline.COLUMNS, name
        counts.append((frame.count(), frame.select("text").distinct().count()))
    assert counts[0] == (44, 42) and counts[2] == (42, 42)
    final = corpus_pipeline.run(spark, scratch)
    assert {r.decoded for r in final.collect()} <= {text_of(i) for i in [*range(40), 90, 91]}
    empty = frame.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).collect() == []
