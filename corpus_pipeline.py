"""Turn a table of documents into token ids for training, stage by stage.

Bad documents go first, then lines and documents that repeat others; the
sources are mixed to their target weights, and what is left is encoded. Each
stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes every
stage's result and reads it again as the next one's documents.

Stages know a document by its id and a digest of its text. So rows without an
id, or with an id that others have too, are told apart by their texts, and
equal rows share one fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.line_dedup import without_repeated_lines
from sluice.llm.mixing import mix
from sluice.llm.piece_bpe import encode_and_decode
from sluice.llm.quality import quality_verdicts
from sluice.llm.simhash import near_duplicates
from sluice.session import work_dir

#: The columns of documents, which all stages but the last return.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identified(docs: DataFrame) -> DataFrame:
    """The columns of documents and ``_key``, by which a stage's decisions find their rows again."""
    return docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("text")).alias("_key"))


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that fail the quality rules, or whose source fails them."""
    docs = identified(docs)
    return docs.join(quality_verdicts(docs, "_key").where("kept"), "_key", "left_semi").select(*COLUMNS)


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents of which nothing is left."""
    return counted(without_repeated_lines(identified(docs), "_key"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""
    docs = identified(docs)
    first = near_duplicates(docs, "_key").where("_key = component_id").select("_key").distinct()
    return docs.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*COLUMNS)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources have their target weights.

    A document is left out, taken, or taken up to three times; of the one that
    a source's last block cuts, the nearest whole number of times counts.
    """
    docs = identified(docs)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    taken = mix(docs, "_key").select("_key", times.alias("_times")).where("_times > 0").dropDuplicates(["_key"])
    return docs.join(taken, "_key").select(*COLUMNS, F.explode(F.sequence(F.lit(1), "_times"))).select(*COLUMNS)


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("simhash near-dedup", near_duplicate_stage),
    ("mixing sources to target weights", mixing_stage),
    ("sentencepiece encoding and decoding", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; results go to a new folder in the shared one."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
