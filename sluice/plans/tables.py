"""Stored tables of a dataset: current state, ledger and warehouse table.

Plain Parquet has no atomic row-level update, so the current-state table is
kept as numbered versions: each run writes the merged result to a new
folder, and a version counts once its ``_SUCCESS`` marker exists. A failed
write therefore never changes what readers see. The catalog entry, when a
table name is given, is pointed at the newest version.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.warehouse import cast_to_warehouse, warehouse_schema
from sluice.plans.store import list_dirs, path_exists, read_text, write_text

_PREFIX = "v"

#: Files that a writing task keeps open. With Spark's default sizes a task reads no more small files than this.
OPEN_DAYS = 32


@dataclass
class VersionedTable:
    """A table stored as numbered, write-once Parquet folders under ``root``."""

    spark: SparkSession
    root: str
    name: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def versions(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.root):
            if d.startswith(_PREFIX) and d[len(_PREFIX):].isdigit() and path_exists(
                    self.spark, f"{self.root}/{d}/_SUCCESS"):
                out.append(int(d[len(_PREFIX):]))
        return sorted(out)

    def _dir(self, n: int) -> str:
        return f"{self.root.rstrip('/')}/{_PREFIX}{n:08d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def current_dir(self) -> str | None:
        v = self.versions()
        return self._dir(v[-1]) if v else None

    def read(self) -> DataFrame | None:
        d = self.current_dir()
        return self.spark.read.parquet(d) if d else None

    def stored_properties(self) -> dict[str, str]:
        text = read_text(self.spark, f"{self.root}/_properties.json")
        return json.loads(text) if text else {}

    def write(self, df: DataFrame, sort_by: str | None = None) -> str:
        """Write ``df`` as the next version; readers switch only when it is complete."""
        v = self.versions()
        target = self._dir((v[-1] if v else 0) + 1)
        out = df.sortWithinPartitions(sort_by) if sort_by else df
        # The next number is past every committed version, so a folder already
        # there is a write that died before committing and may be replaced.
        out.write.mode("overwrite").parquet(target)
        if not v and self.properties:
            write_text(self.spark, f"{self.root}/_properties.json", json.dumps(self.properties, sort_keys=True))
        self._register(target)
        return target

    def write_version(self, df: DataFrame, version: int, sort_by: str | None = None) -> str:
        """Write ``df`` as version ``version``; a version already committed is left as it is."""
        target = self._dir(version)
        if version in self.versions():
            return target
        out = df.sortWithinPartitions(sort_by) if sort_by else df
        # An earlier attempt of this version that died before committing is overwritten.
        out.write.mode("overwrite").parquet(target)
        self._register(target)
        return target

    def _register(self, location: str) -> None:
        if not self.name:
            return
        props = self.stored_properties() or self.properties
        tbl = ""
        if props:
            tbl = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in sorted(props.items())) + ")"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{location}'{tbl}")


LEDGER_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("batch_date", T.DateType())])


@dataclass
class Ledger:
    """Days loaded into the warehouse, one row per (dataset, batch_date)."""

    spark: SparkSession
    root: str

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.root)

    def read(self) -> DataFrame:
        df = self._table.read()
        return df if df is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)

    def days(self, dataset: str) -> set:
        return {r.batch_date for r in self.read().filter(F.col("dataset") == dataset).collect()}

    def replace(self, rows: DataFrame) -> None:
        # The ledger holds one row per loaded day, so one task writes it.
        self._table.write(rows.select("dataset", F.col("batch_date").cast("date")).distinct().coalesce(1))

    def add(self, dataset: str, days) -> None:
        days = set(days) - self.days(dataset)
        if not days:
            return
        new = self.spark.createDataFrame([(dataset, d) for d in sorted(days)], LEDGER_SCHEMA)
        self.replace(self.read().unionByName(new))

    def remove(self, dataset: str, days) -> None:
        days = set(days)
        keep = self.read().filter(~((F.col("dataset") == dataset) & F.col("batch_date").isin(list(days))))
        self.replace(keep)


@dataclass
class FileLog:
    """Delivered files that a run has ingested, one row per (folder, file_name); runs only append."""

    spark: SparkSession
    root: str

    def read(self) -> DataFrame:
        schema = "folder string, file_name string"
        return self.spark.read.schema(schema).parquet(self.root) if path_exists(self.spark, self.root) else self.spark.createDataFrame([], schema)

    def add(self, files: DataFrame) -> None:
        files.select("folder", "file_name").distinct().write.mode("append").parquet(self.root)


@dataclass
class WarehouseTable:
    """The warehouse table: a catalog table partitioned by day, so a day's load can be repeated."""

    spark: SparkSession
    name: str
    location: str
    day: str = "sale_date"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(self, gold_schema: T.StructType) -> bool:
        """Create the table from the gold schema when absent; return whether it was created."""
        if self.exists():
            return False
        schema = warehouse_schema(gold_schema)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
                       f"PARTITIONED BY ({self.day}) LOCATION '{self.location}'")
        # A catalog that forgets tables between sessions must learn of the days loaded before.
        if path_exists(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def columns(self) -> list[str]:
        return self.rows().columns

    def append(self, gold: DataFrame) -> None:
        """Append rows by column name (not position)."""
        self._select(gold).write.insertInto(self.name)

    def replace_days(self, gold: DataFrame) -> None:
        """Overwrite exactly the days present in ``gold``; other days stay. Repeatable.

        Each task keeps a file open per day. Otherwise Spark would first sort all
        rows that a task reads by day, and spill them where they don't fit in
        memory. Only what follows after ``OPEN_DAYS`` days is sorted.
        """
        settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DAYS)}
        old = {key: self.spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            self._select(gold).write.insertInto(self.name, overwrite=True)
        finally:
            for key, value in old.items():
                self.spark.conf.set(key, value)

    def clear_day(self, day) -> None:
        """Empty one day's partition, as after a failed load."""
        schema = T.StructType([f for f in self.rows().schema.fields if f.name != self.day])
        view = f"empty_{abs(hash((self.name, str(day))))}"
        self.spark.createDataFrame([], schema).createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT OVERWRITE {self.name} PARTITION ({self.day} = DATE'{day.isoformat()}') "
                           f"SELECT * FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def _select(self, gold: DataFrame) -> DataFrame:
        typed = cast_to_warehouse(gold)
        return typed.select(*[F.col(f"`{c}`") for c in self.columns()])
