"""Delivered CSV files held as landed lines.

Each row is one line of one delivered file: ``folder``, ``file_name``,
``line_no`` (1 is the header) and the ``line`` text. Reading CSV from such a
table keeps the whole job in one scan: the header of every folder is found
with a small aggregate, broadcast, and every data line is split by Spark's
own CSV parser (``from_csv``) and named by its folder's header. Folders may
order or name their columns differently; columns are matched by normalised
name, never by position.

Rows that repeat a (folder, file_name, line_no) are copies of one line and
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.config import SALES, SalesRules
from sluice.functions.dates import parse_batch_date
from sluice.functions.measures import INTEGRAL, is_number, value_kind
from sluice.functions.names import header_names

LINE_KEYS = ["folder", "file_name", "line_no"]

# RFC 4180 quoting: a doubled quote inside a quoted field is one quote. The
# parser reads one short line at a time, so a small input buffer avoids
# allocating the default megabyte for every line.
CSV_OPTIONS = {"escape": '"', "inputBufferSize": "4096"}

_FOLDER_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("headers", T.LongType()),
    T.StructField("header", T.StringType()),
    T.StructField("raw_names", T.ArrayType(T.StringType())),
    T.StructField("names", T.ArrayType(T.StringType())),
])


class Deliveries:
    """Landed lines of delivered CSV files, with per-folder headers."""

    def __init__(self, lines: DataFrame, rules: SalesRules = SALES, landing_uri: str = "landing",
                 folders: list[str] | None = None, copies: bool = True):
        """``copies=False`` declares that no line occurs twice, which saves the one
        full shuffle of the raw lines that removing copies costs."""
        self.rules = rules
        self.spark = lines.sparkSession
        self.landing_uri = landing_uri.rstrip("/")
        raw = lines.select("folder", "file_name", "line_no", "line")
        if folders is not None:
            raw = raw.filter(F.col("folder").isin(list(folders)))
        # Copies repeat all four columns, so a plain hash aggregate drops them. Hash
        # partitioning on the line's key first satisfies that aggregate's
        # distribution, so it runs after this one exchange in parallel instead of
        # map-side in the scan tasks, where copies are too rare to pay off.
        self.lines = raw.repartition(*LINE_KEYS).distinct() if copies else raw
        self._info: list[Row] | None = None

    # -- folders -------------------------------------------------------------

    def header_lines(self) -> DataFrame:
        """Line 1 of every file: folder, file_name, header."""
        return self.lines.filter(F.col("line_no") == 1).select(
            "folder", "file_name", F.col("line").alias("header"))

    def files(self) -> DataFrame:
        """Every delivered file: folder, file_name."""
        return self.header_lines().select("folder", "file_name")

    def folder_headers(self) -> DataFrame:
        """One row per folder: its day, how many distinct headers its files have, and the names."""
        heads = self.header_lines().groupBy("folder").agg(
            F.count_distinct("header").alias("headers"), F.min("header").alias("header"))
        raw_names = F.split("header", ",")
        return heads.select(
            "folder",
            parse_batch_date("folder", self.rules).alias("batch_date"),
            "headers",
            "header",
            raw_names.alias("raw_names"),
            header_names(raw_names).alias("names"),
        )

    def days(self) -> list[Row]:
        """Every folder with its day, or NULL where the name is no day."""
        return self.folder_info()

    def folder_info(self, folders: list[str] | None = None) -> list[Row]:
        """Folder metadata on the driver: one small row per folder, in date order."""
        if self._info is None:
            rows = self.folder_headers().collect()
            self._info = sorted(rows, key=lambda r: (r.batch_date is None, r.batch_date or 0, r.folder))
        if folders is not None:
            return [r for r in self._info if r.folder in folders]
        return self._info

    def batch_folders(self, until=None, since=None, only=None) -> list[str]:
        """Names of batch-day folders, optionally within [since, until] or among ``only``."""
        out = []
        for r in self.folder_info():
            if r.batch_date is None:
                continue
            if until is not None and r.batch_date > until:
                continue
            if since is not None and r.batch_date < since:
                continue
            if only is not None and r.folder not in only:
                continue
            out.append(r.folder)
        return out

    def folder_table(self, folders: list[str] | None = None) -> DataFrame:
        """Folder metadata as a small DataFrame, rebuilt from the collected rows."""
        rows = [r for r in self.folder_info() if folders is None or r.folder in folders]
        return self.spark.createDataFrame(
            [(r.folder, r.batch_date, r.headers, r.header, list(r.raw_names), list(r.names)) for r in rows],
            _FOLDER_SCHEMA,
        )

    def width(self) -> int:
        return max((len(r.names) for r in self.folder_info()), default=1)

    def column_order(self, folders: list[str] | None = None) -> list[tuple[str, object]]:
        """Every normalised column with the first day it appears, in order of arrival."""
        seen: dict[str, object] = {}
        for r in self.folder_info():
            if r.batch_date is None or (folders is not None and r.folder not in folders):
                continue
            for name in r.names:
                seen.setdefault(name, r.batch_date)
        return list(seen.items())

    # -- rows ----------------------------------------------------------------

    def _parsed(self, folders: list[str], positions: list[str] = ()) -> DataFrame:
        """Data lines of ``folders`` parsed once, joined with their folder's small metadata row.

        Columns: folder, file_name, line_no, batch_date, file_path, names,
        values (the cells by position), ok (false when the folder's files
        disagree on the header or its names collide), and ``p_<name>``: the
        1-based position of each requested column in the folder's header.
        """
        info_rows = []
        for r in self.folder_info():
            if r.folder not in folders:
                continue
            names = list(r.names)
            ok = r.headers == 1 and len(set(names)) == len(names)
            info_rows.append((r.folder, r.batch_date, ok, names,
                              *[names.index(c) + 1 if c in names else None for c in positions]))
        schema = ", ".join(["folder string", "batch_date date", "ok boolean", "names array<string>"]
                           + [f"`p_{c}` int" for c in positions])
        info = self.spark.createDataFrame(info_rows, schema)
        width = self.width()
        cells = ", ".join(f"c{i} STRING" for i in range(width))
        data = self.lines.filter((F.col("line_no") > 1) & F.col("folder").isin(folders))
        # Parse once per line in its own projection; cells are read from the
        # parsed struct afterwards, so the parser never runs once per field.
        parsed = data.select("folder", "file_name", "line_no", F.from_csv(F.col("line"), cells, CSV_OPTIONS).alias("cells"))
        values = F.array(*[F.col(f"cells.c{i}") for i in range(width)])
        # One row per folder: without the hint, Spark would shuffle every line to meet it.
        return parsed.join(F.broadcast(info), "folder").select(
            "folder", "file_name", "line_no", "batch_date",
            F.concat_ws("/", F.lit(self.landing_uri), "folder", "file_name").alias("file_path"),
            "names", values.alias("values"), "ok", *[f"p_{c}" for c in positions])

    @staticmethod
    def _refuse_bad_folder(value):
        return F.when(~F.col("ok"), F.raise_error(F.concat(
            F.lit("folder "), F.col("folder"), F.lit(" has differing or colliding headers")))).otherwise(value)

    def records(self, folders: list[str] | None = None) -> DataFrame:
        """One row per data line of the given folders (all batch-day folders by default).

        Columns: folder, file_name, line_no, batch_date, file_path, fields
        (normalised header name to raw text; an empty field is NULL). A folder
        whose files disagree on the header, or whose header repeats a name,
        fails the read instead of misplacing values.
        """
        if folders is None:
            folders = self.batch_folders()
        parsed = self._parsed(folders)
        fields = F.map_from_arrays(F.col("names"), F.slice("values", 1, F.size("names")))
        return parsed.select("folder", "file_name", "line_no", "batch_date", "file_path",
                             self._refuse_bad_folder(fields).alias("fields"))

    def flat(self, folders: list[str], names: list[str], presence: list[str] = ()) -> DataFrame:
        """Data lines with each named column as ``_raw_<name>`` (NULL when the folder lacks it).

        ``_has_<name>`` tells, for the names in ``presence``, whether the
        folder's header has the column. Cells are read by a position resolved
        once per folder, so no per-row map is built.
        """
        parsed = self._parsed(folders, list(dict.fromkeys([*names, *presence])))
        cols = [F.element_at("values", F.col(f"`p_{c}`")) for c in names]
        if cols:
            cols[0] = self._refuse_bad_folder(cols[0])
        return parsed.select(
            "folder", "file_name", "line_no", "batch_date", "file_path",
            *[c.alias(f"_raw_{n}") for c, n in zip(cols, names)],
            *[F.col(f"`p_{c}`").isNotNull().alias(f"_has_{c}") for c in presence])

    def value_kinds(self, flat: DataFrame, names: list[str]) -> DataFrame:
        return infer_kinds(flat, names)

    def typed_flat(self, folders: list[str], names: list[str], text: list[str], presence: list[str]) -> DataFrame:
        """Flat rows with the inferred kind of each free-text column attached."""
        flat = self.flat(folders, names, presence)
        return with_kinds(flat, self.value_kinds(flat, text))

    def transformed(self, folders: list[str] | None = None, infer: bool = True) -> DataFrame:
        """Cleaned, silver-shaped rows of the given folders (see ``operators.transform``).

        ``infer=False`` skips the per-folder inference pass; free-text columns
        then keep their delivered text. Jobs that never read those columns
        use it to save a pass over the data.
        """
        from sluice.operators.transform import transform_flat, used_columns

        if folders is None:
            folders = self.batch_folders()
        extras = [c for c, _ in self.column_order(folders)]
        names, text, presence = used_columns(self.rules, extras)
        if infer and self.rules.infer:
            flat = self.typed_flat(folders, names, text, presence)
        else:
            flat = self.flat(folders, names, presence)
        return transform_flat(flat, self.rules, extras)


def with_kinds(flat: DataFrame, kinds: DataFrame) -> DataFrame:
    """Flat rows with their folder's ``_kind_`` columns.

    ``kinds`` has one row per folder and is sent to every task. A shuffle by
    folder would put all rows of a large day into one task.
    """
    return flat.join(F.broadcast(kinds), "folder", "left")


def infer_kinds(flat: DataFrame, names: list[str]) -> DataFrame:
    """Per folder, what type inference would make of each free-text column: ``_kind_<name>``.

    ``integer``, ``double``, ``boolean`` or ``string``; one aggregate per
    folder with a few flags per column, combined map-side, so the shuffle
    carries one small row per folder and task.
    """
    aggs = []
    for i, c in enumerate(names):
        v = F.col(f"`_raw_{c}`")
        aggs += [
            F.bool_and(v.isNull() | v.rlike(INTEGRAL)).alias(f"i{i}"),
            F.bool_and(v.isNull() | is_number(v)).alias(f"d{i}"),
            F.bool_and(v.isNull() | F.lower(v).isin("true", "false")).alias(f"b{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    if not aggs:
        return flat.select("folder").distinct()
    flags = flat.groupBy("folder").agg(*aggs)
    return flags.select("folder", *[
        value_kind(F.col(f"i{i}"), F.col(f"d{i}"), F.col(f"b{i}"), F.col(f"n{i}")).alias(f"_kind_{c}")
        for i, c in enumerate(names)])


def found_kinds(kinds: DataFrame) -> DataFrame:
    """``kinds`` computed now, without columns that are plain text in every folder.

    Such columns keep their text anyway. Code to convert each of them makes a
    wide row's projection so long that the JVM doesn't compile it.
    """
    rows = kinds.collect()
    told = [c for c in kinds.columns if c == "folder" or any(r[c] != "string" for r in rows)]
    return kinds.sparkSession.createDataFrame([tuple(r[c] for c in told) for r in rows], ", ".join(f"`{c}` string" for c in told))
