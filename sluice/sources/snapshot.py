"""A folder of Parquet tables that describe one landing area.

``delivery_lines`` holds every line of every delivered CSV file,
``delivery_files`` the object listing with landing times, ``load_markers``
the marker objects of earlier warehouse loads and ``warehouse_statements``
the warehouse's statement history. Each is read lazily so that Spark prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import SALES, SalesRules


@dataclass
class Snapshot:
    spark: SparkSession
    root: str
    rules: SalesRules = SALES

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def lines(self) -> DataFrame:
        return self.table("delivery_lines")

    @property
    def files(self) -> DataFrame:
        return self.table("delivery_files")

    @property
    def markers(self) -> DataFrame:
        return self.table("load_markers")

    @property
    def statements(self) -> DataFrame:
        return self.table("warehouse_statements")

    def deliveries(self, folders: list[str] | None = None, files: DataFrame | None = None):
        """The delivered lines, optionally of some folders or of the (folder, file_name) in ``files`` alone.

        The table holds no line twice, so none of its text is shuffled to find
        copies. Only a table of fewer parts than there are cores is spread.
        """
        from sluice.sources.landed import Deliveries

        lines = self.lines.select("folder", "file_name", "line_no", "line")
        if files is not None:
            lines = lines.join(F.broadcast(files), ["folder", "file_name"], "left_semi")
        if len(self.lines.inputFiles()) < self.spark.sparkContext.defaultParallelism:
            lines = lines.repartition("folder", "file_name", "line_no")
        return Deliveries(lines, rules=self.rules, landing_uri=f"{self.root}/landing", folders=folders, copies=False)
