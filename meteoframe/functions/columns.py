"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value, literal: bool = False) -> Column:
    """A Column from a Column, a column name or (``literal=True``) a constant."""
    if isinstance(value, Column):
        return value
    return F.lit(value) if literal else F.col(value)
