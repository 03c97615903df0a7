"""Quality rules for documents, with verdicts on whole hosts.

Each document is measured and judged by itself. Failures are then counted per
host, and every host's failure rate is shrunk towards the rate of all hosts by
a beta prior fitted to them, so that a host with few documents is not condemned
for one bad page. Documents of a host whose shrunk rate is above the limit are
rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import SPACES, WORD, kept, lookup, text_of

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A host is rejected if more than this share of its documents is expected to fail.
MAX_HOST_FAILURES = 0.75

#: The prior counts as at most so many documents, so that a host with many is judged by its own.
MAX_PRIOR = 20.0

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def covered(starts: Column, width: int) -> Column:
    """How many places windows of ``width`` cover that begin at these starts, which are in order."""
    gain = lambda at, i: F.when(i == 0, width).otherwise(F.least(F.lit(width), at - F.get(starts, i - 1)))
    return F.aggregate(F.transform(starts, gain), F.lit(0), lambda total, n: total + n)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``quality``: a structure of the measures and ``base_failed``.

    Windows of three words are compared by 64-bit digests.
    """
    text = text_of(text_col)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    step = docs.withColumns({"_words": F.array_remove(F.split(text, SPACES), ""), "_lines": lines})
    # One element for each word that begins a window of three.
    digest = lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    begins = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    step = step.withColumn("_windows", F.transform(begins, digest))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda d, i: F.struct(d.alias("digest"), i.alias("at")))
    step = step.withColumn("_windows", F.when(some, F.sort_array(placed)))
    beside = lambda x, i: F.coalesce(x["digest"] == F.get("_windows", i)["digest"], F.lit(False))
    twice = F.filter("_windows", lambda x, i: beside(x, i - 1) | beside(x, i + 1))
    step = step.withColumn("_windows", F.sort_array(F.transform(twice, lambda x: x["at"])))
    n_words, repeated = F.size("_words").cast("long"), F.coalesce(covered(F.col("_windows"), 3), F.lit(0)).cast("long")
    quality = F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
    )
    failed = (F.col("quality.n_words") < MIN_WORDS) | (100 * F.col("quality.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("quality.n_words"))
    return step.withColumn("quality", quality).withColumn("quality", F.col("quality").withField("base_failed", failed)).drop("_words", "_lines", "_windows")


def host_verdicts(judged: DataFrame, host_col: str, limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per host: ``host``, ``failure_rate`` (shrunk) and ``host_failed``.

    The prior has the mean of the hosts' rates and, by the method of moments,
    their spread without the part that chance adds to rates of few documents. Rows without a host are left out.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n"), F.sum(F.col("quality.base_failed").cast("long")).alias("failures"))
    hosts = kept(hosts)
    rate = F.col("failures") / F.col("n")
    mean, spread, few = (x or 0.0 for x in hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first())
    own = spread - mean * (1 - mean) * few
    weight = min(MAX_PRIOR, max(0.0, mean * (1 - mean) / own - 1)) if own > 0 else MAX_PRIOR
    shrunk = (F.col("failures") + weight * mean) / (F.col("n") + weight)
    return hosts.select("host", shrunk.alias("failure_rate"), (shrunk > limit).alias("host_failed"))


def with_verdicts(judged: DataFrame, host_col: str) -> DataFrame:
    """``judged`` (rows with ``quality``) with ``quality.kept``: passed by itself and not of a rejected host."""
    bad = lookup(kept(host_verdicts(judged, host_col).where("host_failed").select(F.col("host").alias("_bad_host"))))
    joined = judged.join(bad, judged[host_col] == bad["_bad_host"], "left")
    passed = ~F.col("quality.base_failed") & F.col("_bad_host").isNull()
    return joined.withColumn("quality", F.col("quality").withField("kept", passed)).drop("_bad_host")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its id, the measures, ``base_failed`` and ``kept``.

    Null texts count as empty and fail; documents without a host are judged by
    themselves alone. Repeated rows are each judged and each count for their
    host. Other columns are not read. No documents give no rows.
    """
    found = measured(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")))
    found = with_verdicts(kept(found.select("id", "host", "quality")), "host")
    return found.select(F.col("id").alias(id_col), "quality.*")
