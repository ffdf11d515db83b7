"""Numeric predicates and conversions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    regexp_replace,
    rint,
    signum,
    when,
)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None).cast("double"))


def is_valid_price(value: Column) -> Column:
    """Check that a value is finite and non-negative."""
    return (value >= 0) & (value < math.inf)


def whole_number(text: Column) -> Column:
    """Parse a string such as `120` or `120.0` as a bigint without casting through double. Return null if invalid."""
    return regexp_replace(text, r"\.0*\z", "").try_cast("bigint")


def nearest_cent(amount: Column) -> Column:
    """Round a double to cents using its exact binary value, with ties to even.

    Spark's built-in rounding uses the shortest decimal representation instead, so it rounds 2.675 up.
    """
    cents = amount * 100
    # The high and low parts each multiply by 100 exactly, which recovers the rounding error of the product above.
    high = amount.cast("float").cast("double")
    rounding_error = (high * 100 - cents) + (amount - high) * 100
    return (
        rint(
            when(F.abs(cents % 1) == 0.5, cents + signum(rounding_error) / 4).otherwise(
                cents
            )
        )
        / 100
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
