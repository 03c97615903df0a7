"""The operators of this package applied to a folder of tables.

Each function takes a session and a folder that holds ``documents``, ``pages``
and ``embeddings`` as Parquet, works on all rows and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.language import guess_languages, learn
from sluice.llm.mixing import mix
from sluice.llm.passages import without_repeated_passages
from sluice.llm.piece_bpe import encode_and_decode
from sluice.llm.quality import quality_verdicts
from sluice.llm.secret_scan import PATTERNS, find_secrets
from sluice.llm.sharding import assign_shards
from sluice.llm.simhash import near_duplicates
from sluice.llm.topk import top_products
from sluice.llm.url_filter import judge_urls

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES.items())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, failures counted by source."""
    return quality_verdicts(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards having near equal bytes."""
    found = assign_shards(table(spark, folder, "documents"), SHARDS)
    return found.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    found = encode_and_decode(table(spark, folder, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    found = find_secrets(table(spark, folder, "documents"))
    known = lambda s: s["number"] < len(PATTERNS)
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    counts = [F.size(F.filter("secrets", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("secrets", known)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = guess_languages(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    return mix(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    queries: Column = F.col("vec_id") % 20 == 0
    return top_products(table(spark, folder, "embeddings"), queries)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of earlier ones, with a digest of the words that stay."""
    found = without_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
