"""Numeric predicates and aggregates that account for Spark ordering NaN above all other numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check whether a value is greater than zero; false for NaN and null."""
    return coalesce((value > 0) & ~isnan(value), lit(False))


def is_positive_finite(value: Column) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite(value: Column) -> Column:
    """Cast a value to double, replacing NaN and infinite values with null."""
    double_value = value.cast("double")
    return when(is_finite(double_value), double_value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that both are treated as the same missing value."""
    return when(~isnan(value), value)


def to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero.

    Floating-point noise is removed first, so summation order cannot change how a tie rounds.
    """
    return F.round(F.round(amount, 6), 2)


def total(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
