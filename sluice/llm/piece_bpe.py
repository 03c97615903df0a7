"""Encode and decode texts with a SentencePiece BPE model, vectorised over words.

The symbols of many different words lie in one flat array. Every round finds
the best-ranked pair of each word and merges it, leftmost first, in all words
at once; finished words leave the array, until no pair remains.

Merges don't cross the border before a run of spaces, as no piece of a model of
this kind holds a space after another character. So each different word is
encoded once a batch, however often it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import shared

SPACE = "▁"

#: Characters of words that a task remembers at most; it then starts anew. Longer words aren't remembered.
REMEMBERED = 5_000_000
SHORT = 40

#: Words from this length on are merged one pair at a time, since each round over all of them would cost their length.
LONG = 2_000

#: Rows that are handed on at a time.
ROWS = 500

NONE = np.iinfo("i8").max


class Pieces:
    """A BPE model with byte fallback: its pieces, their ranks and what merges into what."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = len(model)
        texts = [model.id_to_piece(i) for i in range(n)]
        special = {i for i in range(n) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        ids = {texts[i]: i for i in range(n) if i not in special}
        if any(re.search(f"[^{SPACE}]{SPACE}", text) for text in ids):
            raise ValueError("a piece holds a space after another character")
        self.plain = frozenset(ids.values())
        self.byte_ids = np.zeros(256, "i4")
        for i in filter(model.is_byte, range(n)):
            self.byte_ids[int(texts[i][1:-1], 16)] = i
        #: What each piece is in a decoded text; unknown ones get SentencePiece's own mark, control pieces nothing.
        self.bytes = [bytes([int(t[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)]
        ranks = np.unique([-model.get_score(i) for i in range(n)], return_inverse=True)[1]
        chars = sorted((ord(t), i) for t, i in ids.items() if len(t) == 1)
        self.chars, self.char_ids = (np.array(x, "i8") for x in zip(*chars))
        pairs = sorted((ids[t[:k]] * n + ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
        self.n, (self.pairs, self.merged) = n, (np.array(x, "i8") for x in zip(*pairs))
        self.ranks = ranks[self.merged]
        # A merge is hasty if it makes a piece that can grow by a merge of no lower priority: others of its rank must wait.
        hasty = np.zeros(ranks.max() + 1, bool)
        for part in (self.pairs // n, self.pairs % n):
            hasty[ranks[part[self.ranks <= ranks[part]]]] = True
        self.hasty = hasty
        #: Farther apart than this, merges of one rank can't touch each other's symbols.
        self.apart = 2 * max(map(len, ids)) + 2
        longest = max((len(t) for t in ids if not t.strip(SPACE)), default=1)
        #: Characters that stand side by side in some piece; no merge can join others.
        self.joined = frozenset(t[k : k + 2] for t in ids for k in range(len(t) - 1))
        self.words = re.compile(f"{SPACE}{{{longest}}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def split(self, text: str) -> list[str]:
        """Parts of the text, as it is encoded, that no merge joins."""
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if all(len(word) <= SHORT for word in words):
            return words
        return [part for word in words for part in (self.cut(word) if len(word) > SHORT else [word])]

    def cut(self, word: str) -> list[str]:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def encode_long(self, word: str) -> np.ndarray:
        """The ids of one long word: the best merge comes next, of equal ones the leftmost."""
        if "merges" not in self.__dict__:
            self.merges = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
            self.id_of = dict(zip(map(chr, self.chars.tolist()), self.char_ids.tolist()))
        symbols = [self.id_of.get(c, -1 - ord(c)) for c in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        merge_at = lambda i, j: self.merges.get(symbols[i] * self.n + symbols[j]) if symbols[i] >= 0 and symbols[j] >= 0 else None
        todo = [(found[0], i, symbols[i], symbols[i + 1]) for i in range(len(word) - 1) if (found := merge_at(i, i + 1))]
        heapify(todo)
        while todo:
            _, i, left, right = heappop(todo)
            j = after[i]
            if symbols[i] != left or j == len(word) or symbols[j] != right:
                continue  # one of the two has been merged otherwise
            symbols[i], symbols[j], after[i] = merge_at(i, j)[1], None, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(word) and (found := merge_at(a, b)):
                    heappush(todo, (found[0], a, symbols[a], symbols[b]))
        left = np.array([s for s in symbols if s is not None], "i8")
        return left.astype("i4") if left.min() >= 0 else self.with_bytes(left)

    def pair_at(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each symbol and the next in its word: the rank of their merge (or NONE), and its place in ``merged``."""
        keys = symbols[:-1] * self.n + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        good = (self.pairs[at] == keys) & (words[:-1] == words[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        return np.r_[np.where(good, self.ranks[at], NONE), NONE], np.r_[at, 0]

    def encode_words(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each word; words are not empty."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype("i8")
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        symbols = np.where(self.chars[at] == codes, self.char_ids[at], -1 - codes)  # negative: not in the model
        words = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), "i8", len(texts)))
        done = []
        while len(symbols):
            ranks, at = self.pair_at(symbols, words)
            first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.r_[first, len(words)]))
            over = best == NONE
            done.append((words[over], symbols[over]))
            chosen = np.flatnonzero((ranks == best) & ~over)
            # Of pairs that share symbols, every other one from the left; of hasty ones, those with no other close before.
            gap = np.diff(chosen, prepend=-self.apart - 1)
            gap[1:][words[chosen[1:]] != words[chosen[:-1]]] = self.apart + 1
            place = np.arange(len(chosen))
            run = np.maximum.accumulate(np.where(gap > 1, place, 0))
            take = np.where(self.hasty[ranks[chosen]], gap > self.apart, (place - run) % 2 == 0)
            chosen = chosen[take]
            symbols[chosen] = self.merged[at[chosen]]
            stays = ~over
            stays[chosen + 1] = False
            symbols, words = symbols[stays], words[stays]
        words, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(words, kind="stable")
        words, symbols = words[order], symbols[order]
        parts = np.split(symbols, np.flatnonzero(np.diff(words)) + 1)
        return [part.astype("i4") if part.min() >= 0 else self.with_bytes(part) for part in parts]

    def with_bytes(self, symbols: np.ndarray) -> np.ndarray:
        """Characters that the model lacks become the ids of their bytes."""
        return np.concatenate([[s] if s >= 0 else self.byte_ids[list(chr(-1 - s).encode())] for s in symbols]).astype("i4")

    def decode(self, ids: list[int]) -> str:
        """The text of these ids; each byte that is not part of a character becomes U+FFFD."""
        data = b"".join([self.bytes[i] for i in ids])
        if next((i in self.plain for i in ids if self.bytes[i]), False):
            data = data.removeprefix(b" ")  # the space that encoding put before the text
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


class Encoder:
    """Encodes texts and remembers the words it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known, self.size = pieces, {}, 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        split = [self.pieces.split(text) for text in texts]
        new = list({word for words in split for word in words if word not in self.known})
        usual, long = [w for w in new if len(w) < LONG], [w for w in new if len(w) >= LONG]
        found = dict(zip(usual, self.pieces.encode_words(usual))) if usual else {}
        found |= {word: self.pieces.encode_long(word) for word in long}
        ids = [[found[w] if w in found else self.known[w] for w in words] for words in split]
        kept = {word: part for word, part in found.items() if len(word) <= SHORT}
        self.known.update(kept)
        self.size += sum(map(len, kept))
        return [np.concatenate(parts) if parts else np.empty(0, "i4") for parts in ids]


def encode_and_decode(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` (array of int) and ``decoded``, the text that the ids give.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names; only the driver reads it. Null
    and empty texts have no ids and an empty decoded text. Repeated rows are
    kept. Texts of any length are taken whole, also without spaces. Other
    columns are not read. No documents give no rows.
    """
    pieces = shared(docs.sparkSession, Pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces())
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.pieces.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), lists, decoded], ["id", "ids", "decoded"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
    return found.withColumnRenamed("id", id_col)
