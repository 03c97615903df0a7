"""Remove passages that an earlier document of the corpus already has.

Every document marks phrases at places that depend on the words alone, so that
documents with a passage in common mark a phrase of it in common. Phrases that
several documents mark are compiled into Aho-Corasick automata, one for each
shard of documents, and all documents are streamed through them. Wherever a
phrase occurs, the passages around it are compared with those of the other
documents; what an earlier document has word for word goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import kept

#: Words of a passage and of a phrase in it. Long phrases seldom repeat where the passage doesn't.
PASSAGE = 50
PHRASE = 25

#: Bytes of text in a shard of documents, which a task holds. Its automaton has the phrases that occur there.
SHARD_BYTES = 16 << 20

#: Odd multipliers of the two digests of a run of words.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

PASSAGES = pa.list_(pa.struct([("high", pa.int64()), ("low", pa.int64())]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def digests_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))


def run_digests(digests: np.ndarray, n: int, multiplier: int) -> np.ndarray:
    """A digest of each ``n`` consecutive values, all arithmetic being modulo 2**64."""
    powers = lambda base: np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(digests) - 1, base, "u8")])
    sums = np.r_[np.uint64(0), np.cumsum(digests * powers(pow(multiplier, -1, 1 << 64)))]
    return (sums[n:] - sums[:-n]) * powers(multiplier)[: len(digests) - n + 1]


def lowest_of(values: np.ndarray, n: int) -> np.ndarray:
    """The lowest of each ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (n - size)], values[n - size :])


def marked_phrases(digests: np.ndarray, passage: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases in each passage the one with the lowest digest: their digests, and where each occurs first."""
    of_phrases = run_digests(digests, phrase, MULTIPLIERS[0])
    places = np.flatnonzero(np.isin(of_phrases, lowest_of(of_phrases, passage - phrase + 1)))
    marked, first = np.unique(of_phrases[places], return_index=True)
    return marked, places[first]


def text_digest(words: list[bytes]) -> tuple[int, int]:
    high, low = np.frombuffer(xxhash.xxh3_128_digest(b" ".join(words)), "i8").tolist()
    return high, low


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a stretch of ``length`` from one of ``starts``."""
    steps = np.zeros(n + 1, "i8")
    np.add.at(steps, np.clip(starts, 0, n), 1)
    np.add.at(steps, np.clip(starts + length, 0, n), -1)
    return np.cumsum(steps)[:n] > 0


class Shard:
    """Documents of a shard, and the phrases and texts that they share with others."""

    def __init__(self, docs: pa.RecordBatch, shared: pa.RecordBatch, passage: int, phrase: int):
        high, low, first = (shared.column(name) for name in ("high", "low", "id"))
        texts = low.is_valid()
        self.texts = dict(zip(zip(high.filter(texts).to_pylist(), low.filter(texts).to_pylist()), first.filter(texts).to_pylist()))
        phrases = set(high.filter(low.is_null()).to_numpy().view("u8").tolist())
        self.docs, self.passage, self.phrase = docs, passage, phrase
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.digests = []
        for text in docs.column("text"):
            words = words_of(text.as_py())
            self.digests.append(digests_of(words))
            if len(words) >= passage:
                marked, places = marked_phrases(self.digests[-1], passage, phrase)
                for at in (at for digest, at in zip(marked.tolist(), places.tolist()) if digest in phrases):
                    self.automaton.add_word(f" {b' '.join(words[at : at + phrase]).decode()} ")
        if len(self.automaton):
            self.automaton.make_automaton()

    def located(self) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
        """Each document that holds phrases: its number, its words, and where the phrases begin."""
        for i, text in enumerate(self.docs.column("text") if len(self.automaton) else ()):
            words = words_of(text.as_py())
            joined = f" {b' '.join(words).decode()} "
            ends = np.fromiter((end for end, _ in self.automaton.iter(joined)), "i8")
            if len(ends) and len(words) >= self.passage:
                spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), "<u4") == ord(" "))
                yield i, words, np.searchsorted(spaces, ends) - self.phrase

    def stretches(self) -> Iterator[pa.RecordBatch]:
        """The rows of ``located_passages``."""
        seen = set()
        for i, words, phrases in self.located():
            id_ = self.docs.column("id")[i].as_py()
            if self.texts.get(text_digest(words), id_) < id_:
                starts = np.unique(np.r_[np.arange(0, len(words) - self.passage, self.passage), len(words) - self.passage])
                lists = [pa.nulls(len(starts), t) for t in (pa.int64(), pa.int64(), PASSAGES)]
            else:
                found = Stretches(self.digests[i], phrases, self.passage, self.phrase)
                starts, keys = found.places[found.first], list(zip(*found.keys.tolist()))
                new = np.fromiter((key not in seen for key in keys), bool, len(keys))
                seen.update(keys)
                ends = np.r_[0, np.cumsum(found.lengths * new)].astype("i4")
                listed = pa.StructArray.from_arrays(signed(found.digests[:, np.repeat(new, found.lengths)]), ["high", "low"])
                lists = [*signed(found.keys), pa.ListArray.from_arrays(ends, listed)]
            same = self.docs.select(["id", "digest"]).take(pa.array(np.full(len(starts), i)))
            yield pa.RecordBatch.from_arrays([*same.columns, pa.array(starts.astype("i4")), *lists], ["id", "digest", "start", "high", "low", "passages"])


class Stretches:
    """Passages that may repeat, as stretches of neighbours around one phrase.

    Documents that share more than a passage mostly share whole stretches, so
    these are compared first.
    """

    def __init__(self, digests: np.ndarray, phrases: np.ndarray, passage: int, phrase: int):
        room = passage - phrase + 1
        of_phrases = run_digests(digests, phrase, MULTIPLIERS[0])
        lowest = lowest_of(of_phrases, room)
        #: Where the passages begin whose lowest phrase is one of ``phrases``.
        self.places = np.flatnonzero(np.isin(lowest, of_phrases[phrases]))
        self.digests = np.array([run_digests(digests, passage, m)[self.places] for m in MULTIPLIERS])
        cut = np.r_[True, (np.diff(self.places) > 1) | (np.diff(lowest[self.places]) != 0)][: len(self.places)]
        within = lambda cut: np.arange(len(cut)) - np.maximum.accumulate(np.where(cut, np.arange(len(cut)), 0))
        cut |= within(cut) % room == 0
        #: The first passage of each stretch, how many it has, and its digest.
        self.first = np.flatnonzero(cut)
        self.lengths = np.diff(np.r_[self.first, len(cut)])
        power = np.multiply.accumulate(np.full(room, MULTIPLIERS[0], "u8"))[within(cut)]
        self.keys = np.add.reduceat(self.digests * power, self.first, axis=1) if len(cut) else self.digests


def signed(values: np.ndarray) -> list[pa.Array]:
    return [pa.array(row) for row in np.ascontiguousarray(values).view("i8")]


def shared_phrases(docs: DataFrame, passage: int, phrase: int) -> DataFrame:
    """Rows (shard, id, high, low) for the phrases and whole texts that several documents have.

    id is the first that has it. high and low are a text's digest; of a phrase
    low is null.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [np.empty(0, "i8")], [np.empty((2, 0), "i8")]
            for i, text in enumerate(batch.column("text")):
                words = words_of(text.as_py())
                if len(words) >= passage:
                    marked = marked_phrases(digests_of(words), passage, phrase)[0].view("i8")
                    places.append(np.full(1 + len(marked), i))
                    found.append(np.c_[text_digest(words), [marked, np.zeros_like(marked)]])
            places, (high, low) = np.concatenate(places), np.concatenate(found, axis=1)
            rows = batch.select(["shard", "id"]).take(pa.array(places))
            is_phrase = np.r_[False, places[1:] == places[:-1]][: len(places)]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(high), pa.array(low, mask=is_phrase)], ["shard", "id", "high", "low"])

    marked = docs.select("shard", "id", "text").mapInArrow(mark, f"shard int, id {id_type}, high long, low long")
    known = marked.groupBy("high", "low").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.collect_set("shard").alias("shards"))
    return known.where("id < last").select(F.explode("shards").alias("shard"), "id", "high", "low")


def located_passages(docs: DataFrame, shared: DataFrame, passage: int, phrase: int) -> DataFrame:
    """Rows (id, digest, start, high, low, passages) for every stretch of passages around a shared phrase.

    high and low are the stretch's digest, passages those of its passages; a
    shard lists them once. All are null where the whole text is that of an
    earlier document; then passages from the starts given cover it.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def of_shard(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        is_doc = rows.column("is_doc")
        return Shard(rows.filter(is_doc), rows.filter(pc.invert(is_doc)), passage, phrase).stretches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = np.flatnonzero(np.diff(shards)) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(shards)]):
                if held and end > start and shards[start] != current:
                    yield from joined(of_shard(held))
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
                    current = shards[start]
        if held:
            yield from joined(of_shard(held))

    same = docs.select("shard", F.lit(True).alias("is_doc"), "id", "digest", "text")
    rows = same.unionByName(shared.withColumn("is_doc", F.lit(False)), allowMissingColumns=True)
    dealt = rows.repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(run, f"id {id_type}, digest long, start int, high long, low long, passages array<struct<high:long,low:long>>")


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that aren't small."""
    held = []
    for batch in batches:
        held.append(batch)
        if len(held) == 1000:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE, phrase: int = PHRASE) -> DataFrame:
    """Rows (id, digest, runs): the passages of a document that a document with a smaller id has.

    Each run is where its first passage begins and how many follow word by word.
    ``digest`` is the text's XXH64, as rows may share an id but not a text.
    """
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    given = given.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(1 + size // SHARD_BYTES)).cast("int"))
    found = kept(located_passages(given, shared_phrases(given, passage, phrase), passage, phrase))
    stretches = kept(found.where("high is not null").groupBy("high", "low").agg(F.min("id").alias("first"), F.max("passages").alias("passages")))
    # Who has an earlier document's stretch repeats all of it; the first to have it may repeat a part of another stretch.
    whole = found.join(stretches.select("high", "low", "first", F.size("passages").alias("n")), ["high", "low"])
    each = stretches.select("first", F.posexplode("passages").alias("at", "passage"), "high", "low")
    earliest = each.groupBy("passage").agg(F.min("first").alias("earliest"), F.max("first").alias("last")).where("earliest < last").drop("last")
    part = each.join(earliest, "passage").where("earliest < first").groupBy("high", "low").agg(F.collect_list("at").alias("part"))
    run = lambda start, n: F.struct(start.cast("int").alias("start"), n.cast("int").alias("n"))
    all_of_it, one = F.array(run(F.col("start"), F.col("n"))), F.lit(1)
    runs = F.when(F.col("id") > F.col("first"), all_of_it).otherwise(F.transform("part", lambda at: run(at + F.col("start"), one)))
    runs = whole.join(part, ["high", "low"], "left").select("id", "digest", runs.alias("runs")).where("runs is not null")
    runs = runs.union(found.where("high is null").select("id", "digest", F.array(run(F.col("start"), one))))
    return runs.groupBy("id", "digest").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE, phrase: int = PHRASE) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the words that stay joined by a space.

    A word goes if it lies in ``passage`` consecutive words that also occur, word
    for word, in a document with a smaller id. Passages are judged on the texts
    as given; what repeats within one document only stays. Null and empty texts
    have no words. Rows without an id lose nothing. Rows that share an id count
    as one document, each by its own text. Texts of any length are taken whole.
    Other columns are not read. No documents give no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, left = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                words = words_of(text.as_py())
                counts.append(len(words))
                if runs.is_valid:
                    start, n = (values.to_numpy().astype("i8") for values in runs.values.flatten())
                    gone = covered(start, n + passage - 1, len(words))
                    words = [word for word, out in zip(words, gone) if not out]
                removed.append(counts[-1] - len(words))
                left.append(b" ".join(words))
            columns = [batch.column("id"), pa.array(counts, "i8"), pa.array(removed, "i8"), pa.array(left, "binary").cast("string")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])

    # The list of repeated passages grows with the corpus, so it is never sent whole to an executor.
    repeated = repeated_passages(docs, id_col, text_col, passage, phrase).hint("merge")
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    rows = given.join(repeated, ["id", "digest"], "left").select("id", "text", "runs")
    found = rows.mapInArrow(strip, f"id {id_type}, n_words long, n_removed long, text string")
    return found.withColumnRenamed("id", id_col)
