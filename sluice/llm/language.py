"""Guess the language of texts from their words, and from character sequences where words are unknown.

A word that the labelled texts hold scores by its log frequency in each
language. For any other word the longest of its character sequences that are
known decide: those of five characters, else of four, and so on.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import shared, text_of

#: Labelled documents that the model learns from, about, in each language.
LEARNED_DOCS = 2_000

#: Entries of each length by which a language is known, its most frequent ones.
LANGUAGE_ENTRIES = 16_000

#: Lengths of character sequences; words have a mark at either end.
LENGTHS = (5, 4, 3, 2, 1)

#: Texts whose words are scored together.
ROWS = 200

LETTERS = re.compile(r"[^\W\d_]+")


def digests(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit number for each sequence of n characters, given their code points."""
    total = np.zeros(max(len(codes) - n + 1, 0), "u8")
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : len(codes) - n + 1 + i] + np.uint64(1)
    return total


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")


class LanguageModel:
    """Log frequencies by language of words and of character sequences."""

    def __init__(self, languages: list[str], lengths: list[int], texts: list[str], counts: list[int]):
        """Parallel lists: in which language a text occurs how often; words have the length 0."""
        self.languages = sorted(set(languages))
        column = {language: i for i, language in enumerate(self.languages)}
        #: By length: texts (for words) or sorted digests, and their scores.
        self.words: dict[str, int] = {}
        self.keys: dict[int, np.ndarray] = {}
        self.scores: dict[int, np.ndarray] = {}
        for length in (0, *LENGTHS):
            rows = [(column[a], text, n) for a, m, text, n in zip(languages, lengths, texts, counts) if m == length]
            places = {text: i for i, text in enumerate(sorted({text for _, text, _ in rows}))}
            scores = np.full((len(places), len(column)), 0.1)
            for language, text, n in rows:
                scores[places[text], language] += n
            scores = np.log(scores / scores.sum(axis=0)) if rows else scores
            if length:
                keys = digests(code_points(list(places)), length)[::length]
                order = np.argsort(keys)
                self.keys[length], scores = keys[order], scores[order]
            else:
                self.words = places
            self.scores[length] = scores

    def score(self, words: list[str]) -> np.ndarray:
        """How much each word speaks for each language; nothing where not even its letters are known."""
        found = np.fromiter((self.words.get(word, -1) for word in words), "i8", len(words))
        out = np.zeros((len(words), len(self.languages)))
        out[found >= 0] = self.scores[0][found[found >= 0]]
        rest = np.flatnonzero(found < 0)
        for n in LENGTHS:
            if not len(rest) or not len(self.keys[n]):
                continue
            marked = [f" {words[i]} " for i in rest]
            sizes = np.fromiter(map(len, marked), "i8", len(marked))
            owner = np.repeat(np.arange(len(rest)), sizes)
            last = np.cumsum(sizes)[owner]
            keys = digests(code_points(marked), n)
            inside = np.arange(len(keys)) + n <= last[: len(keys)]
            at = np.minimum(np.searchsorted(self.keys[n], keys), len(self.keys[n]) - 1)
            known = np.flatnonzero(inside & (self.keys[n][at] == keys))
            hits = np.bincount(owner[known], minlength=len(rest))
            for language in range(len(self.languages)):
                sums = np.bincount(owner[known], self.scores[n][at[known], language], len(rest))
                out[rest[hits > 0], language] = sums[hits > 0] / hits[hits > 0]
            rest = rest[hits == 0]
        return out

    def guess(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Of each text the likeliest language and its probability; ``und`` and 0 for one without letters."""
        split = [LETTERS.findall(text.lower()) if text else [] for text in texts]
        place = {word: i for i, word in enumerate({word for words in split for word in words})}
        scores, letters = self.score(list(place)), np.array([any(map(str.isalpha, word)) for word in place], bool)
        out = []
        for words in split:
            rows = np.fromiter((place[word] for word in words), "i8", len(words))
            if not self.languages or not letters[rows].any():
                out.append(("und", 0.0))
                continue
            total = scores[rows].sum(axis=0)
            out.append((self.languages[int(total.argmax())], float(1 / np.exp(total - total.max()).sum())))
        return out


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages in ``lang_col``; rows without a label or text teach nothing.

    Learns from about ``LEARNED_DOCS`` documents of each language, chosen by a
    digest of their ids, and keeps the
    ``LANGUAGE_ENTRIES`` most frequent entries of each language and length. An entry
    that one language keeps has its counts in all of them.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.lower(text_of(text_col)).alias("text"))
    sizes = dict(rows.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], [], [], [])
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, LEARNED_DOCS / n)))), F.col("lang"))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    words = chosen.select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), F.lit(1))).alias("text")).groupBy("lang", "text").agg(F.count("*").alias("n"))
    entry = lambda n: lambda text: F.struct(F.lit(n).alias("length"), text.alias("text"))
    marked = F.concat(F.lit(" "), "text", F.lit(" "))
    pieces = [F.transform(F.regexp_extract_all(marked, F.lit(f"(?=(.{{{n}}}))"), F.lit(1)), entry(n)) for n in LENGTHS]
    entries = words.select("lang", "n", F.explode(F.concat(F.array(entry(0)(F.col("text"))), *pieces)).alias("entry"))
    counts = entries.groupBy("lang", "entry.length", "entry.text").agg(F.sum("n").alias("n"))
    most = Window.partitionBy("lang", "length").orderBy(F.col("n").desc(), "text")
    placed = counts.withColumn("place", F.row_number().over(most))
    top = placed.withColumn("place", F.min("place").over(Window.partitionBy("length", "text"))).where(F.col("place") <= LANGUAGE_ENTRIES)
    return LanguageModel(*(column.to_pylist() for column in top.where("text != ' '").select("lang", "length", "text", "n").toArrow().columns))


def guess_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: a structure of ``lang`` and ``score``, the probability from 0 to 1.

    Null texts and texts without letters get ``und`` and 0. The guess depends
    on the whole text alone, however long; of equally likely languages the
    model's first counts. Repeated rows are kept. No documents give no rows.
    A column ``language`` that ``docs`` already has is replaced.
    """
    model_there = shared(docs.sparkSession, model)

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        model = model_there()
        parts = [model.guess(list(texts[i : i + ROWS])) for i in range(0, len(texts), ROWS)]
        return pd.DataFrame([guess for part in parts for guess in part], columns=["lang", "score"])

    return docs.withColumn("language", guess(F.col(text_col)))
