"""Read Parquet tables from a data directory using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from visitlore.operators import balance
from visitlore.schemas import FILE_SCHEMAS, LOOKUP_KINDS, SCHEDULING_SCHEMAS, ddl

Tables = dict[str, DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. For compute-heavy jobs, set ``spread`` to repartition by the first column."""
    df = spark.read.schema(ddl(FILE_SCHEMAS[name])).parquet(table_path(data_dir, name))
    return balance.spread(df, next(iter(FILE_SCHEMAS[name]))) if spread else df


def read_scheduling(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = SCHEDULING_SCHEMAS,
    spread: bool = False,
) -> Tables:
    """Read scheduling snapshot tables by name. ``spread`` applies only to ``booked_visit``."""
    names = list(names)
    tables = {
        name: read_table(spark, data_dir, name, spread and name == "booked_visit")
        for name in names
        if name not in LOOKUP_KINDS
    }
    if kinds := [name for name in names if name in LOOKUP_KINDS]:
        lookup_df = read_table(spark, data_dir, "lookup_name")
        for kind in kinds:
            tables[kind] = lookup_df.filter(f"kind = '{kind}'").drop("kind")
    return tables


def validate_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type.

    Simply reading with the declared schema would silently fill missing columns with nulls.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, dtype in read_table(spark, data_dir, name).dtypes
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaMismatchError(f"{name}: " + "; ".join(errors))
