"""Turn delivered rows into silver-shaped rows.

Per row: the key becomes a number, text columns pass through, each measure
is parsed as double or takes its default when the folder lacks the column,
the discount is clamped into [0, 1], ``final_price`` is derived, both dates
stay text, and the folder's day is stamped as ``sale_date`` with its year,
month and day. Every step is a projection, so the whole chain runs inside
one code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.config import SALES, SalesRules
from sluice.functions.measures import clamp, discounted, inferred_text, parse_double, whole_key
from sluice.functions.names import normalize_name

LINEAGE = ["folder", "file_name", "line_no"]


def _raw(c: str) -> Column:
    return F.col(f"`_raw_{c}`")


def _has(c: str) -> Column:
    return F.col(f"`_has_{c}`")


def _kind(c: str) -> Column:
    return F.col(f"`_kind_{c}`")


def extra_columns(columns: Iterable[str], rules: SalesRules = SALES) -> list[str]:
    """Columns outside the rules, in the order given; they are stored as text."""
    return [c for c in columns if c not in rules.stored]


def measure(c: str, rules: SalesRules = SALES) -> Column:
    """A measure parsed as double, or its default when the folder lacks it (P4/P5)."""
    parsed = parse_double(_raw(c))
    defaults = rules.default_map
    if c in defaults:
        return F.when(_has(c), parsed).otherwise(F.lit(float(defaults[c])))
    return parsed


def text_value(c: str) -> Column:
    return inferred_text(_raw(c), _kind(c))


def used_columns(rules: SalesRules = SALES, extras: Iterable[str] = ()) -> tuple[list[str], list[str], list[str]]:
    """(every column the cleaning reads, the free-text ones among them, the defaulted measures)."""
    names = list(rules.delivered)
    names += [c for c in extra_columns(extras, rules) if c not in names]
    text = [c for c in names if c in rules.text_columns or c in extra_columns(extras, rules)]
    return names, text, list(rules.default_map)


def silver_expressions(rules: SalesRules = SALES, extras: Iterable[str] = ()) -> list[Column]:
    """The projection from a flat row (``_raw_``/``_has_``/``_kind_`` columns) to a stored one."""
    day = F.col("batch_date")
    cols: dict[str, Column] = {rules.key: whole_key(_raw(rules.key))}
    cols |= {c: text_value(c) for c in (*rules.text_columns, *extra_columns(extras, rules))}
    cols |= {c: measure(c, rules) for c in rules.measures}
    cols |= {c: _raw(c) for c in rules.date_columns}
    if rules.rate:
        cols[rules.rate] = clamp(cols[rules.rate])
        cols["final_price"] = discounted(cols[rules.total], cols[rules.rate])
    cols |= {"file_path": F.col("file_path"), rules.batch_column: day}
    cols |= {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    return [cols[c].alias(c) for c in (*rules.stored, *extra_columns(extras, rules))]


def transform_flat(flat: DataFrame, rules: SalesRules = SALES, extras: Iterable[str] = ()) -> DataFrame:
    """Flat rows (``_raw_``/``_has_``/``_kind_`` columns) to silver rows, keeping the lineage columns."""
    _, text, _ = used_columns(rules, extras)
    missing = [c for c in text if f"_kind_{c}" not in flat.columns]
    if missing:
        flat = flat.withColumns({f"_kind_{c}": F.lit(None).cast("string") for c in missing})
    return flat.select(*LINEAGE, *silver_expressions(rules, extras))


def silver_columns(df: DataFrame) -> DataFrame:
    """Drop the lineage columns, keeping what the stored table holds."""
    return df.drop(*LINEAGE)


# -- the same steps on an ordinary DataFrame read from CSV files -------------------


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule; two names that collide raise."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def with_batch_date(df: DataFrame, batch_date, rules: SalesRules = SALES) -> DataFrame:
    """Stamp the folder's day as ``sale_date`` (a literal date or a column)."""
    value = batch_date if isinstance(batch_date, Column) else F.lit(batch_date).cast("date")
    return df.withColumn(rules.batch_column, value)


def cast_or_default(df: DataFrame, rules: SalesRules = SALES) -> DataFrame:
    """Parse each defaulted measure as double, or add its default when the column is absent."""
    cols = {}
    for c, v in rules.defaults:
        cols[c] = parse_double(F.col(c).cast("string")) if c in df.columns else F.lit(float(v))
    return df.withColumns(cols)


def cast_required(df: DataFrame, rules: SalesRules = SALES) -> DataFrame:
    """Parse the required total; a missing column is an error."""
    if rules.total not in df.columns:
        raise ValueError(f"required column {rules.total!r} is missing")
    return df.withColumn(rules.total, parse_double(F.col(rules.total).cast("string")))


def dates_to_string(df: DataFrame, rules: SalesRules = SALES) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("string") for c in rules.date_columns if c in df.columns})


def with_date_parts(df: DataFrame, column: str = "sale_date") -> DataFrame:
    return df.withColumns({"year": F.year(column), "month": F.month(column), "day": F.dayofmonth(column)})


def transform_batch(df: DataFrame, batch_date, rules: SalesRules = SALES) -> DataFrame:
    """The job's cleaning chain on a DataFrame read from one folder's CSV files.

    Headers are normalised, the source file and day are stamped, measures are
    parsed or defaulted, the discount is clamped and the derived columns are
    added. The key becomes a number and free-text columns become strings.
    """
    lineage = {"__file_path": "file_path", "__file_name": "file_name"}
    data = [c for c in df.columns if c not in lineage]
    named = normalize_headers(df.select(*[F.col(f"`{c}`") for c in data]))
    out = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(data, named.columns)],
                    *[F.col(c).alias(n) for c, n in lineage.items() if c in df.columns])
    if "file_path" not in out.columns:
        out = out.withColumn("file_path", F.lit(None).cast("string"))
    out = with_batch_date(out, batch_date, rules)
    out = cast_or_default(out, rules)
    out = cast_required(out, rules)
    out = out.withColumn(rules.rate, clamp(F.col(rules.rate)))
    out = out.withColumn("final_price", discounted(F.col(rules.total), F.col(rules.rate)))
    out = dates_to_string(out, rules)
    out = with_date_parts(out, rules.batch_column)
    out = out.withColumn(rules.key, F.col(rules.key).cast("bigint"))
    return out
