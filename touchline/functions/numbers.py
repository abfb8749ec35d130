"""Exact arithmetic helpers. Decimals are used because doubles would round 2.3 / 92 down to 0.02."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    lit,
    try_divide,
    try_element_at,
)


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide and round half away from zero. Return null if the denominator is zero."""
    return F.round(try_divide(numerator.cast("decimal(22,4)"), denominator), scale)


def rounded_mean(value: Column | str, scale: int = 2) -> Column:
    """Return the mean of a group's non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(value), count(value), scale)


def round_to_int(value: Column) -> Column:
    """Round to the nearest integer, half away from zero. A plain cast would truncate."""
    return F.round(value).cast("int")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return the sum of a group's values, or 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def difference(left: str, right: str) -> Column:
    """Subtract integer column `right` from `left`, casting to bigint to avoid overflow."""
    return col(left).cast("bigint") - col(right)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small constant mapping. Return null if the key is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)
