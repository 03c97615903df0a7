"""Storage helpers on Hadoop's file system API, so the same code runs on any store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def count_matches(spark: SparkSession, pattern: str) -> int:
    """How many files or folders match a pattern such as ``<root>/*/*.csv``."""
    fs, p = _fs(spark, pattern)
    return len(fs.globStatus(p) or [])


def write_dirs(rows: DataFrame, path: str, column: str) -> list[str]:
    """Write ``rows`` to one folder per value of ``column`` below ``path``; return the folders' names.

    Large folders are split over several tasks. What a failed attempt left is replaced.
    """
    rows.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)
    return [d for d in list_dirs(rows.sparkSession, path) if d.startswith(f"{column}=")]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote itself (a stale version or partition)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first line of each file; no more of the files is read than a buffer."""
    jvm = spark.sparkContext._jvm

    def first(path: str) -> str:
        fs, p = _fs(spark, path)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
        try:
            return lines.readLine() or ""
        finally:
            lines.close()

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first, paths))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that readers see only once it is whole; fail if it is there already."""
    folder, _, name = path.rpartition("/")
    write_text(spark, f"{folder}/_{name}.new", text)
    fs, new = _fs(spark, f"{folder}/_{name}.new")
    if path_exists(spark, path) or not fs.rename(new, _fs(spark, path)[1]):
        raise RuntimeError(f"{path} was written by another run")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
