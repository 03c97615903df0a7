"""Small inputs built by the tests themselves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_csv(root: str, folder: str, name: str, text: str) -> str:
    os.makedirs(os.path.join(root, folder), exist_ok=True)
    path = os.path.join(root, folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text.strip("\n") + "\n")
    return path


def lines_frame(spark: SparkSession, files: dict[tuple[str, str], str], copies: int = 1) -> DataFrame:
    """A landed-lines table from {(folder, file_name): csv text}; ``copies`` repeats every row."""
    rows = []
    for (folder, name), text in files.items():
        for i, line in enumerate(text.strip("\n").split("\n"), start=1):
            rows.extend([(folder, name, i, line)] * copies)
    return spark.createDataFrame(rows, "folder string, file_name string, line_no int, line string")
