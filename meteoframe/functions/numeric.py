"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteoframe.functions.columns import as_column


def nan_to_null(value) -> Column:
    """NaN becomes null; other values (null included) pass through."""
    value = as_column(value)
    return F.nanvl(value, F.lit(None).cast("double"))


#: A decimal number. A cast alone would also read "12d" and "1f", as program text has them.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def text_to_double(text) -> Column:
    """Text trimmed and read as a double; anything but a decimal number is null."""
    text = F.trim(as_column(text))
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def is_measured(value) -> Column:
    """True when a double holds a real value (neither null nor NaN)."""
    value = as_column(value)
    return value.isNotNull() & ~F.isnan(value)


def nan_high_key(value) -> Column:
    """Sort key that orders null lowest and NaN highest, real values between."""
    value = as_column(value)
    return F.struct(
        F.when(value.isNull(), 0).when(F.isnan(value), 2).otherwise(1).alias("rank"),
        F.when(is_measured(value), value).alias("value"))
