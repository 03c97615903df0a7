"""Find credentials in texts, with their places.

Three kinds have a pattern: assignments to names such as ``password``, access
keys and hexadecimal strings. Other random strings are found by the Shannon
entropy of a window that slides over each long run of key characters. The
counts behind it are updated for the character that enters and the one that
leaves. Limits depend on the characters that a run has, and strings that are
known to be harmless are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import text_of

#: kind: (pattern, group that must be long, its least length). Kinds are in order of output.
#: Runs that are too short are no matches: a long text has one at nearly every word. A short
#: assignment is a match, as it uses up text in which another one could begin.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"(AKIA[A-Z0-9]{14,})", 1, 18),
    "hex": (r"([0-9a-f]{16,})", 1, 16),
}

#: Where a text can't have a match that is long enough, its matches aren't listed.
POSSIBLE = {"assign": r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""", "access": r"AKIA[A-Z0-9]{14}", "hex": r"[0-9a-f]{16}"}

#: Runs of key characters that hold a window, and the window's length.
WINDOW = 24
RUN = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{24,}+)"

#: Character classes by pattern of the whole run, and the entropy in bits from which a window counts as random.
CLASSES = [
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 4.0),
    (r"^(?=.*[0-9])(?=.*[a-z]).+$", 3.5),
    (r"^(?=.*[0-9])(?=.*[A-Z]).+$", 3.5),
]

#: A word, a number, or a word with a number at its end. Words may be joined by capitals.
PART = r"(?:(?:[A-Z]*+[a-z]{2,}+)++|[A-Z]++|[a-z])?+[0-9]*+"

#: Runs that are no secrets: UUIDs, words joined by dashes or underscores, examples, and paths and the like, all of whose parts are words or numbers.
ALLOWED = r"(?i:^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[a-z]++([_-][a-z]++)++[_-]?[0-9]*$|example|placeholder|x{6})|^" + PART + "(?:[/_=+-]" + PART + ")++$"

SPANS = "array<struct<start:int,end:int,value:string>>"


def spans(found: str) -> Column:
    """Places of all matches, from the texts between them, the matches and their values in column ``found``."""
    item = lambda match, i: F.struct(F.length(F.get(f"{found}.between", i)).alias("gap"), F.length(match).alias("n"), F.get(f"{found}.values", i).alias("value"))

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["n"]).alias("end"), x["value"].alias("value"))
        return F.struct((start + x["n"]).alias("at"), F.array_append(done["spans"], span).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.coalesce(F.aggregate(F.transform(f"{found}.matches", item), first, add, lambda done: done["spans"]), F.array().cast(SPANS))


def matches(text: Column, pattern: str, group: int, possible: str) -> Column:
    """What ``spans`` needs, or null for a text without a possible match."""
    every = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    return F.when(text.rlike(possible), F.struct(F.split(text, pattern, -1).alias("between"), every(0).alias("matches"), every(group).alias("values")))


def window_entropy(run: Column) -> Column:
    """The highest Shannon entropy, in bits a character, of the windows of a run."""
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    step = lambda n: F.get(terms, n + 1) - F.get(terms, n)

    def slide(state: Column, char: Column) -> Column:
        full = F.length(state["window"]) == WINDOW
        rest = F.when(full, F.substring(state["window"], 2, WINDOW)).otherwise(state["window"])
        left = F.when(full, step(count(rest, F.substring(state["window"], 1, 1)))).otherwise(0.0)
        total = state["total"] - left + step(count(rest, char))
        entropy = F.when(F.length(rest) == WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(F.concat(rest, char).alias("window"), total.alias("total"), F.greatest(state["most"], entropy).alias("most"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.filter(F.split(run, ""), lambda c: c != ""), start, slide, lambda state: state["most"])


def random_run(run: Column) -> Column:
    """Whether a run of key characters looks random and isn't known to be harmless."""
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(run.rlike(pattern), F.lit(bits)).otherwise(limit)
    return F.coalesce(F.when(limit.isNotNull() & ~run.rlike(ALLOWED), window_entropy(run) >= limit), F.lit(False))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, structures of start, kind number, end, ``kind`` and ``value``.

    Places count characters from 0, the end excluded. Secrets are in order of
    start, then kind: those of ``PATTERNS``, then ``entropy``. Matches of a kind
    don't overlap, and a match that is too short still uses up its text.
    ``entropy`` leaves out what another kind has found. Null texts count as
    empty and have no secrets. Repeated rows are kept. Other columns are not
    read. No documents give no rows.
    """
    given = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    text = F.col("text")
    looked = {f"_{kind}": matches(text, pattern, group, POSSIBLE[kind]) for kind, (pattern, group, _) in PATTERNS.items()}
    step = given.withColumns(looked | {"_run": matches(text, RUN, 1, RUN)}).drop("text")
    step = step.withColumns({name: spans(name) for name in [*looked, "_run"]})
    numbered = lambda number, kind: lambda s: F.struct(s["start"], F.lit(number).alias("number"), s["end"], F.lit(kind).alias("kind"), s["value"])
    long = lambda least: lambda s: F.length(s["value"]) >= least
    known = F.concat(*(
        F.transform(F.filter(f"_{kind}", long(least)), numbered(i, kind))
        for i, (kind, (_, _, least)) in enumerate(PATTERNS.items())
    ))
    step = step.withColumn("_known", known)
    free = lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    more = F.transform(F.filter("_run", lambda s: free(s) & random_run(s["value"])), numbered(len(PATTERNS), "entropy"))
    return step.select(F.col("id").alias(id_col), F.sort_array(F.concat("_known", more)).alias("secrets"))
