"""Helpers to evaluate an expensive expression once and reuse its value.

Catalyst inlines an expression at every reference, including filters pushed down below a
projection. For JSON parsing or regex matching, this multiplies the cost of a scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), body)[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but make later filters and projections reuse its value."""
    return df.withColumn(name, F.explode(F.array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name not already in ``df``, compared case-insensitively."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
