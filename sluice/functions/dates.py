"""Folder names and dates.

A batch folder is named after its day, in the form that the dataset's rules
give. Orders come day first, with a four-digit year; day and month may lack
zero padding (``7-3-2025``). Anything else, including impossible days such as
``31-02-2025``, is not a batch folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.config import SALES, SalesRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_batch_date(folder: Column | str, rules: SalesRules = SALES) -> Column:
    """Folder name to date; NULL when the name is not a real calendar day."""
    c = _col(folder)
    return F.when(c.rlike(rules.folder_shape), F.try_to_date(c, rules.folder_format))


def batch_label(day: Column | str, rules: SalesRules = SALES) -> Column:
    """Date to its zero-padded ``DD-MM-YYYY`` label (folder, gold and marker names)."""
    return F.date_format(_col(day), rules.label_format)


def marker_key(day: Column | str, rules: SalesRules = SALES) -> Column:
    """Object key of the marker written after a day's warehouse load."""
    return F.concat(F.lit(rules.marker_prefix), batch_label(day, rules), F.lit(rules.marker_suffix))


def parse_marker_key(key: Column | str, rules: SalesRules = SALES) -> Column:
    """Marker key back to its day; NULL for keys that are not day markers."""
    pattern = "^" + _escape(rules.marker_prefix) + r"([0-9]{2}-[0-9]{2}-[0-9]{4})" + _escape(rules.marker_suffix) + "$"
    label = F.regexp_extract(_col(key), pattern, 1)
    return F.when(label != "", F.try_to_date(label, rules.label_format))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)
