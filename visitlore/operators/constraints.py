"""Validate a summary against its table schema and constraints in the reporting database."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.operators.summaries import Summary

TEXT_BYTES = 65_535
INT_RANGE = (-(2**31), 2**31 - 1)

# Use types wide enough for any value, so that casting to the schema never truncates.
_SPARK_TYPES = {
    "bigint": "bigint",
    "int": "bigint",
    "date": "date",
    "datetime": "timestamp_ntz",
}


def conform_to_schema(df: DataFrame, summary: Summary) -> DataFrame:
    """Select the summary's declared columns in order and cast them to the matching Spark types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {_SPARK_TYPES.get(dtype, 'string')}) AS {name}"
            for name, dtype in summary.columns.items()
        )
    )


def violations(df: DataFrame, summary: Summary) -> DataFrame:
    """Count the rows that violate each rule in a single pass, omitting rules with no violations."""
    primary_key = next(iter(summary.columns))
    rules = list(_row_rules(summary))
    counts_per_key = (
        conform_to_schema(df, summary)
        .groupBy(primary_key)
        .agg(
            F.expr("count(*) AS sharing"),
            *(
                F.expr(f"count_if({predicate}) AS {rule}_{column}")
                for column, rule, predicate in rules
            ),
        )
    )
    count_exprs = [(primary_key, "primary_key", "if(sharing > 1, sharing, 0)")]
    count_exprs += [(column, rule, f"{rule}_{column}") for column, rule, _ in rules]
    findings_sql = ", ".join(
        f"struct('{column}' AS column_name, '{rule}' AS rule, sum({count_expr}) AS violations)"
        for column, rule, count_expr in count_exprs
    )
    return (
        counts_per_key.selectExpr(f"array({findings_sql}) AS findings")
        .select(F.lit(summary.name).alias("summary_name"), F.inline("findings"))
        .filter("violations > 0")
    )


def _row_rules(summary: Summary) -> Iterator[tuple[str, str, str]]:
    """Yield the column, rule name and SQL violation predicate for each row-level constraint."""
    for column in summary.required:
        yield column, "not_null", f"{column} IS NULL"
    for column, dtype in summary.columns.items():
        if varchar_match := re.fullmatch(r"varchar\((\d+)\)", dtype):
            yield column, "max_length", f"char_length({column}) > {varchar_match[1]}"
        elif dtype == "text":
            yield column, "max_length", f"octet_length({column}) > {TEXT_BYTES}"
        elif dtype == "int":
            yield column, "int_range", f"{column} NOT BETWEEN {INT_RANGE[0]} AND {INT_RANGE[1]}"
