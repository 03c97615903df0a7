"""Add-only schema evolution of the stored table.

Columns that only a batch has are added to the table as text; existing rows
read NULL. Columns that only the table has are NULL in the batch's rows.
Columns are matched by name and the table's types win, so an incoming value
that cannot take the table's type fails the merge instead of turning NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_columns(target: T.StructType, source: T.StructType) -> list[str]:
    """Names the source has and the target lacks, in source order."""
    have = {f.name for f in target.fields}
    return [f.name for f in source.fields if f.name not in have]


def add_new_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target with every source-only column appended as a NULL string column."""
    added = new_columns(target.schema, source.schema)
    return target.withColumns({c: F.lit(None).cast("string") for c in added}) if added else target


def evolved_schema(target: T.StructType, source: T.StructType) -> T.StructType:
    """The table schema after adding the source's new columns as strings."""
    fields = list(target.fields)
    fields += [T.StructField(c, T.StringType(), True) for c in new_columns(target, source)]
    return T.StructType(fields)


def align_to(source: DataFrame, schema: T.StructType) -> DataFrame:
    """The source in the table's column order and types; absent columns are NULL.

    A strict cast is used, so a value the table type cannot hold raises.
    """
    have = set(source.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f"`{f.name}`")
            cols.append((c if source.schema[f.name].dataType == f.dataType else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return source.select(*cols)
