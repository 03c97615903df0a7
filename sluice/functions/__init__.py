"""Column-level functions: date labels, header names, measure rules."""

from sluice.functions.dates import batch_label, marker_key, parse_batch_date, parse_marker_key
from sluice.functions.names import normalize_name, normalize_name_col
from sluice.functions.measures import clamp, discounted, inferred_text, parse_double

__all__ = [
    "batch_label", "marker_key", "parse_batch_date", "parse_marker_key",
    "normalize_name", "normalize_name_col",
    "clamp", "discounted", "inferred_text", "parse_double",
]
