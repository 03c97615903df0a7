"""Header normalisation.

A delivered header name is trimmed of spaces, tabs and line breaks at both
ends, lower-cased, and each remaining space becomes ``_``. Punctuation stays,
and two spaces give two underscores, so ``Promo  Code`` and ``Promo Code``
are different columns. A column without a name, as a comma at the end of the
header makes it, is named after its place: ``_c11``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE = " \t\r\n"


def normalize_name(name: str) -> str:
    """Normalise one header name on the Python side (for ``DataFrame.toDF``)."""
    return name.strip(_EDGE).lower().replace(" ", "_")


def normalize_name_col(name: Column) -> Column:
    """The same rule as a Spark expression, for headers held in a table."""
    trimmed = F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))


def header_names(names: Column) -> Column:
    """The normalised names of a header's columns."""
    named = lambda name, i: F.when(name == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(name)
    return F.transform(F.transform(names, normalize_name_col), named)


def plain_path(uri: Column) -> Column:
    """A file's location as it is named in the store: ``a%20b.csv`` is ``a b.csv``, and ``+`` stays."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
