"""Measure rules: parsing, clamping, the net price and inferred text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as CSV type inference reads it: optional sign, digits only.
INTEGRAL = r"^[+-]?[0-9]+$"


# How every text that reads as double begins.
NUMBER_LIKE = r"^[\x00-\x20]*[+-]?(?:[0-9.]|(?i:nan|inf))"


def parse_double(value: Column) -> Column:
    """Text to double; text that is not a number becomes NULL instead of failing."""
    return value.try_cast("double")


def is_number(value: Column) -> Column:
    """Whether text reads as double. Most other text is told by its form, as a failing cast costs far more."""
    return value.rlike(NUMBER_LIKE) & ~value.rlike("[0-9]-") & value.try_cast("double").isNotNull()


def whole_key(value: Column) -> Column:
    """Text to a whole number; text that is none fails the job, as rows would lose their key."""
    refused = F.raise_error(F.concat(F.lit("not a whole number: "), value)).cast("bigint")
    return F.when(value.isNotNull(), F.coalesce(value.try_cast("bigint"), refused))


def clamp(value: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp into [lo, hi]. NULL stays NULL; NaN counts as above every number."""
    return F.when(value < lo, F.lit(lo)).when(value > hi, F.lit(hi)).otherwise(value)


def discounted(total: Column, rate: Column) -> Column:
    """Net amount ``total * (1 - rate)``, unrounded; NULL propagates."""
    return total * (F.lit(1.0) - rate)


def whole_number(value: Column) -> Column:
    """A whole number of any length without leading zeros or a plus sign."""
    short = F.regexp_replace(value, r"^([+-]?)0+(?=[0-9])|^[+]", "$1")
    return F.when(short.rlike("^[+-]?0$"), "0").otherwise(F.ltrim(short, F.lit("+")))


def inferred_text(value: Column, kind: Column) -> Column:
    """Text as it reads back after type inference and a cast to string.

    A folder whose values of a column are all whole numbers stores them as
    numbers, so ``007`` reads back as ``7``; all-decimal columns read back in
    Spark's double notation. Other columns keep their text.
    """
    return (
        F.when(kind == "integer", whole_number(value))
        .when(kind == "double", value.try_cast("double").cast("string"))
        .when(kind == "boolean", F.lower(value))
        .otherwise(value)
    )


def value_kind(integral: Column, fractional: Column, logical: Column, filled: Column) -> Column:
    """What type inference decides for one column of one folder, from its flags."""
    return (
        F.when(filled == 0, F.lit("string"))
        .when(integral, F.lit("integer"))
        .when(fractional, F.lit("double"))
        .when(logical, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
