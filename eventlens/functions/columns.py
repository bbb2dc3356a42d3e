"""Small helpers for building column lists and aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

# Relative tolerance: smaller differences are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-13


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(fields))


def explode_structs(*structs: Column) -> Column:
    """Explode each row into one row per struct, with the struct fields as columns."""
    return inline(array(*structs))


def explode_range(first: Column | int, last: Column | int) -> Column:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive."""
    return explode(sequence(lit(first), lit(last), lit(1)))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def total(value: Column | str) -> Column:
    """Aggregate: sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def has_variance(value: Column | str) -> Column:
    """Aggregate: check whether the values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > F.abs(F.max(value)) * _FLOAT_TOLERANCE
