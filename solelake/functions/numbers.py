"""Exact numeric reading of text cells.

A cell is a number when it is a finite decimal literal: optional sign, digits
with at most one point, optional exponent, surrounding whitespace allowed.
Values are read as decimals straight from the text, so the only rounding is
the one to the target scale (half away from zero). Non-numbers become NULL;
a number too large for its target type raises an error rather than turning
into NULL silently.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace allowed around a number: exactly what the decimal cast trims.
_SPACE = "[ \\t\\n\\f\\r]"
# A finite decimal literal, anchored at both ends (\z: a trailing line break is not skipped).
NUMBER_PATTERN = rf"^{_SPACE}*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{_SPACE}*\z"
# A literal whose mantissa has a non-zero digit and which starts with '-'.
NEGATIVE_PATTERN = rf"^{_SPACE}*-[0.]*[1-9]"
# A literal whose mantissa has a non-zero digit.
NONZERO_PATTERN = rf"^{_SPACE}*[+-]?[0.]*[1-9]"
# A positive literal whose digits are a one and, somewhere after it, another non-zero digit after only zeros.
PAST_POWER_OF_TEN_PATTERN = rf"^{_SPACE}*[+]?[0.]*1[0.]*[1-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite_number(col: Column | str) -> Column:
    """True when the text is a finite decimal literal; False for NULL."""
    c = _col(col)
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def is_negative_number(col: Column | str) -> Column:
    """True when the text is a number strictly below zero, decided on the text itself."""
    c = _col(col)
    return is_finite_number(c) & F.coalesce(c.rlike(NEGATIVE_PATTERN), F.lit(False))


def to_decimal(col: Column | str, dtype: T.DecimalType, name: str | None = None,
               on_overflow: str = "fail") -> Column:
    """Read the text as an exact decimal of ``dtype``, rounded half away from zero.

    Non-numbers give NULL. A number that does not fit ``dtype`` raises when
    ``on_overflow`` is ``"fail"`` and gives NULL when it is ``"null"``.
    """
    c = _col(col)
    value = F.when(is_finite_number(c), c.try_cast(dtype))
    if on_overflow == "null":
        return value
    label = name or "value"
    return F.when(
        is_finite_number(c) & value.isNull(),
        F.raise_error(F.concat(F.lit(f"{label} does not fit {dtype.simpleString()}: "), c)),
    ).otherwise(value).cast(dtype)


def to_whole_number(col: Column | str, name: str | None = None) -> Column:
    """Read the text as an int, rounding half away from zero ('2.5' gives 3)."""
    c = _col(col)
    rounded = to_decimal(c, T.DecimalType(38, 0), name, on_overflow="fail")
    label = name or "value"
    return F.when(
        rounded.isNotNull() & rounded.try_cast(T.IntegerType()).isNull(),
        F.raise_error(F.concat(F.lit(f"{label} does not fit int: "), c)),
    ).otherwise(rounded.try_cast(T.IntegerType())).cast(T.IntegerType())


def round_half_up(col: Column | str, dtype: T.DecimalType, name: str | None = None) -> Column:
    """Round an exact decimal expression once, half away from zero, into ``dtype``.

    Raises when the rounded value does not fit ``dtype``.
    """
    c = _col(col)
    rounded = F.round(c, dtype.scale)
    narrowed = rounded.try_cast(dtype)
    label = name or "value"
    return F.when(
        rounded.isNotNull() & narrowed.isNull(),
        F.raise_error(F.lit(f"{label} does not fit {dtype.simpleString()}")),
    ).otherwise(narrowed).cast(dtype)


def decimal_literal(text: str) -> Column:
    """An exact decimal literal; a Python float would turn arithmetic into doubles."""
    return F.lit(Decimal(text))
