"""Allow or block URLs by a rule list that may hold many millions of entries.

A rule is a host followed by the start of a path, such as ``example.com/en/``.
It fits that host and all its subdomains if the URL's path starts with the
rule's path. The longest fitting rule decides; of equally long ones, that with
the longer host.

The list becomes a sorted array of 64-bit digests in a file. Executors fetch
the file once and map it into memory, so the Python workers of a machine share
its pages and only those that are probed are read.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules per file; a longer list takes several files, which are all probed.
RULES_PER_FILE = 20_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_digests(rules: list[tuple[str, str]], path: str) -> None:
    """Write (rule, verdict) pairs as one file: header, path lengths, sorted digests, verdicts, text ends, text."""
    rules = list(dict(rules).items())
    keys = np.array([xxhash.xxh64_intdigest(rule) for rule, _ in rules], "u8")
    order = np.argsort(keys, kind="stable")
    texts = [rules[i][0].encode() for i in order]
    hosts = [len(rule.partition("/")[0]) for rule, _ in rules]
    lengths = sorted({len(rule) - host for (rule, _), host in zip(rules, hosts)})
    with open(path, "wb") as out:
        for part in (
            np.array([len(rules), len(lengths), max(hosts, default=0)], "u8"),
            np.array(lengths, "u8"),
            keys[order],
            np.array([rules[i][1] == "block" for i in order], "u8"),
            np.cumsum([0, *map(len, texts)], dtype="u8"),
        ):
            part.tofile(out)
        out.write(b"".join(texts))


class Digests:
    """A file of ``write_digests``, mapped into memory."""

    def __init__(self, path: str):
        words = np.memmap(path, "u8", "r", shape=(os.path.getsize(path) // 8,))
        n, m, self.longest_host = (int(x) for x in words[:3])
        self.lengths = [int(x) for x in words[3 : 3 + m]]
        self.keys, self.blocks, self.ends = np.split(words[3 + m : 3 + m + 3 * n + 1], [n, 2 * n])
        self.text = np.memmap(path, "u1", "r", offset=8 * (4 + m + 3 * n)) if n else b""

    def find(self, asked: list[str]) -> Iterator[tuple[int, bool]]:
        """(position, blocks) of each asked string that is a rule."""
        if not asked or not len(self.keys):
            return
        keys = np.fromiter(map(xxhash.xxh64_intdigest, asked), "u8", len(asked))
        at = np.searchsorted(self.keys, keys)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys):
            k, rule = int(at[i]), asked[i].encode()
            while k < len(self.keys) and self.keys[k] == keys[i]:  # different strings may share a digest
                if bytes(self.text[int(self.ends[k]) : int(self.ends[k + 1])]) == rule:
                    yield int(i), bool(self.blocks[k])
                    break
                k += 1


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> list[str]:
    """Send a rule list to all executors, including later ones; returns the names of its files.

    ``rules`` are pairs of rule and verdict (``allow`` or ``block``); of equal
    rules the last counts. For a table of rules pass
    ``table.toLocalIterator()``: only one file's rules are in memory at a time.
    """
    folder, names, rules = tempfile.mkdtemp(prefix="url-rules-"), [], iter(rules)
    while part := list(islice(rules, RULES_PER_FILE)):
        names.append(f"{os.path.basename(folder)}-{len(names)}")
        write_digests(part, os.path.join(folder, names[-1]))
        spark.sparkContext.addFile(os.path.join(folder, names[-1]))
    return names


def suffixes(host: str, longest: int) -> Iterator[str]:
    """The host and the domains above it, without those longer than any rule's host."""
    at = 0 if len(host) <= longest else host.find(".", len(host) - longest - 1) + 1 or len(host) + 1
    while at <= len(host):
        yield host[at:]
        at = host.find(".", at) + 1 or len(host) + 1


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``.

    The host is what follows the first ``://``, in lower case (A to Z only); a
    null URL, or one without ``://``, has an empty host and path. URLs that no
    rule fits get the verdict ``otherwise``. Repeated rows are each judged;
    other columns of ``pages`` are not read; no pages give no rows.
    """
    names = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best: list[tuple] = [(0, 0, None, otherwise)] * len(hosts)
        for digests in (Digests(SparkFiles.get(name)) for name in names):
            asked, rows = [], []
            for row, (host, path) in enumerate(zip(hosts, paths)):
                for domain in suffixes(host, digests.longest_host):
                    for n in digests.lengths:
                        if n <= len(path):
                            asked.append(domain + path[:n])
                            rows.append((row, len(domain)))
            for i, blocks in digests.find(asked):
                row, of_host = rows[i]
                best[row] = max(best[row], (len(asked[i]), of_host, asked[i], "block" if blocks else "allow"), key=lambda x: x[:2])
        return pd.DataFrame({"rule": pd.Series([x[2] for x in best], dtype=object), "verdict": [x[3] for x in best]})

    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    return parts.withColumn("found", decide("host", "path")).select(id_col, "host", "path", "found.rule", "found.verdict")
