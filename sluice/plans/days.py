"""The current-state table, stored by day so that a merge costs what its batch touches.

Rows lie in one folder per day, ``write=<n>/<day column>=<day>``, made by the
n-th write. A small list, ``v<n>.json``, says which folders are live; writing
it is the last step of a merge and switches all days at once. So days without
a replaced row keep their files, a failed write leaves the table as it was,
and earlier versions stay readable.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.schema import align_to, evolved_schema
from sluice.plans.store import delete_path, list_files, publish_text, read_text, write_dirs
from sluice.session import work_dir


@dataclass
class DayTable:
    """One row per key, and every row without a key, under ``root``; ``day`` names the day column."""

    spark: SparkSession
    root: str
    day: str = "sale_date"
    name: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    # -- versions ------------------------------------------------------------

    def versions(self) -> list[int]:
        return sorted(int(f[1:-5]) for f in list_files(self.spark, self.root) if f.startswith("v") and f.endswith(".json"))

    def exists(self) -> bool:
        return bool(self.versions())

    def state(self, version: int | None = None) -> dict | None:
        """``days`` (day folder to the write that made it), ``schema``, ``epoch`` and ``properties`` of a version."""
        found = self.versions() if version is None else [version]
        return json.loads(read_text(self.spark, f"{self.root}/v{found[-1]:08d}.json")) if found else None

    def days(self) -> list[str]:
        """The stored days as ISO dates, from the list alone."""
        state = self.state()
        return sorted(unquote(d.partition("=")[2]) for d in state["days"]) if state else []

    def stored_properties(self) -> dict[str, str]:
        return (self.state() or {}).get("properties", {})

    # -- rows ----------------------------------------------------------------

    def read(self, version: int | None = None) -> DataFrame | None:
        state = self.state(version)
        return self._rows(state, state["days"]) if state else None

    def _rows(self, state: dict, days) -> DataFrame:
        schema = T.StructType.fromJson(state["schema"])
        folders = [f"{self.root}/write={state['days'][d]}/{d}" for d in sorted(days)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("write", T.LongType())])
        return self.spark.read.schema(stored).option("basePath", self.root).parquet(*folders).select(*schema.names)

    def write(self, rows: DataFrame, epoch: int | None = None) -> None:
        """Store ``rows`` as the whole table."""
        number = (self.versions() or [0])[-1] + 1
        written = write_dirs(rows, f"{self.root}/write={number}", self.day)
        self._commit(number, dict.fromkeys(written, number), rows.schema, epoch)

    def add_columns(self, names: list[str]) -> None:
        """Add text columns, NULL in all stored rows; no data is written."""
        state = self.state()
        schema = T.StructType.fromJson(state["schema"])
        added = [T.StructField(n, T.StringType()) for n in names if n not in schema.names]
        if added:
            self._commit(self.versions()[-1] + 1, state["days"], T.StructType([*schema.fields, *added]), state["epoch"])

    def merge(self, rows: DataFrame, key: str, order: tuple[str, ...] = ("file_path",), epoch: int | None = None) -> dict[str, int]:
        """Insert new keys and rows without a key, and replace the rows whose key ``rows`` has from no earlier day.

        ``rows`` holds each key once. Of one day the row that is last by
        ``order`` wins. Columns that the table lacks are added as text. A
        micro-batch's number as ``epoch`` makes a repeated merge do nothing.
        Returns how many rows were replaced by day folder.
        """
        state = self.state()
        if state is None:
            self.write(rows, epoch)
            return {}
        if epoch is not None and state["epoch"] is not None and epoch <= state["epoch"]:
            return {}
        schema = evolved_schema(T.StructType.fromJson(state["schema"]), rows.schema)
        number, scratch = self.versions()[-1] + 1, work_dir(self.spark, "merge")
        try:
            align_to(rows, schema).write.parquet(f"{scratch}/rows")
            batch = self.spark.read.schema(schema).parquet(f"{scratch}/rows")
            current = self._rows(state, state["days"])
            place = F.struct(self.day, *(c for c in order if c in current.columns and c in rows.columns))
            stored = current.where(F.col(key).isNotNull()).select(key, F.col(self.day).alias("_day"), place.alias("_stored"))
            met = batch.select(key, place.alias("_new")).join(stored, key).select(key, "_day", (F.col("_new") >= F.col("_stored")).alias("_wins"))
            met.write.parquet(f"{scratch}/met")
            met = self.spark.read.parquet(f"{scratch}/met")
            fresh = batch.join(met.where("not _wins"), key, "left_anti")
            folder = lambda day: f"{self.day}={day.isoformat() if day else '__HIVE_DEFAULT_PARTITION__'}"
            replaced = {folder(r["_day"]): r["count"] for r in met.where("_wins").groupBy("_day").count().collect()}
            touched = set(replaced) | {folder(r[0]) for r in fresh.select(self.day).distinct().collect()} & set(state["days"])
            left = self._rows(state, touched).join(met.where("_wins"), key, "left_anti")
            written = write_dirs(align_to(left, schema).unionByName(fresh.select(*schema.names)), f"{self.root}/write={number}", self.day)
        finally:
            delete_path(self.spark, scratch)
        days = {d: n for d, n in state["days"].items() if d not in touched} | dict.fromkeys(written, number)
        self._commit(number, days, schema, state["epoch"] if epoch is None else epoch)
        return replaced

    def _commit(self, number: int, days: dict[str, int], schema: T.StructType, epoch: int | None) -> None:
        properties = self.stored_properties() or self.properties
        state = {"days": days, "schema": schema.jsonValue(), "epoch": epoch, "properties": properties}
        publish_text(self.spark, f"{self.root}/v{number:08d}.json", json.dumps(state))
        if self.name:
            self._register(state)

    def _register(self, state: dict) -> None:
        """Point the catalog's table at the live folders."""
        schema = T.StructType.fromJson(state["schema"])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        given = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(state["properties"].items()))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY ({self.day}) LOCATION '{self.root}'"
                       + (f" TBLPROPERTIES ({given})" if given else ""))
        parts = [f"PARTITION ({self.day} = '{unquote(d.partition('=')[2])}') LOCATION '{self.root}/write={n}/{d}'" for d, n in state["days"].items()]
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(parts)}")
