"""Ratio and rounding helpers for reports. Division by zero always returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(_to_double(numerator), _to_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(_to_double(numerator) * 100, _to_double(denominator))


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to two decimal places, with ties rounded away from zero.

    The double is scaled before rounding. ``round(x, 2)`` would use its shortest decimal
    representation instead, giving 0.58 for 23 out of 4,000 where SQL warehouses report 0.57.
    """
    return F.round(percent(numerator, denominator) * 100) / 100


def round_half_even(value: Column) -> Column:
    """Round to two decimal places, with ties to even (banker's rounding)."""
    return rint(value * 100) / 100


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error, so that a value exactly on a threshold compares as equal."""
    return F.round(value, 10)


def cents_to_dollars(cents: Column | str) -> Column:
    return _to_double(cents) / 100
