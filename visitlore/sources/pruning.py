"""Pushdown-friendly filters that let a Parquet scan skip files, row groups and pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.sources.workspace import materialize

# Limits for a single filter, which uses either IN lists or range predicates.
MAX_IN_LIST_VALUES = 4_096
_MAX_RANGES = 16
# Parquet predicate depth grows with the length of an IN list, so long lists are split.
_VALUES_PER_IN_LIST = 256
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"

# An id set is summarized on the driver by at most 2 ** 16 ranges.
_RANGE_PREFIX_BITS = 16

# Optional column holding ``compute_bucket_sort_key`` of a table's key. Null where not stored.
BUCKET_SORT_KEY_COLUMN = "_place"


def enable_in_list_pushdown(spark: SparkSession) -> None:
    """Push each ``one_of`` value down to Parquet, instead of only a long list's min and max."""
    if int(spark.conf.get(_IN_FILTER_THRESHOLD_KEY)) < _VALUES_PER_IN_LIST:
        spark.conf.set(_IN_FILTER_THRESHOLD_KEY, _VALUES_PER_IN_LIST)


def one_of(column: str, values: Sequence[int | str]) -> Column:
    """Build an IN predicate for at most ``MAX_IN_LIST_VALUES`` integers or strings."""
    literals = [
        f"string(X'{v.encode().hex()}')" if isinstance(v, str) else f"{v}"
        for v in values
    ]
    offsets = range(0, len(literals), _VALUES_PER_IN_LIST)
    clauses = (
        f"{column} IN ({', '.join(literals[i : i + _VALUES_PER_IN_LIST])})"
        for i in offsets
    )
    return F.expr(" OR ".join(clauses) or "false")


def is_exact_filter(ranges: np.ndarray) -> bool:
    """Return whether ``in_ranges`` can use IN lists, which have no false positives."""
    return len(ranges) <= MAX_IN_LIST_VALUES and np.array_equal(*ranges.T)


def in_ranges(column: str, ranges: np.ndarray) -> Column:
    """Build a predicate covering sorted ``[lowest, highest]`` ranges, with few false positives."""
    if is_exact_filter(ranges):
        return one_of(column, ranges[:, 0].tolist())
    gaps = ranges[1:, 0].astype(float) - ranges[:-1, 1]
    splits = np.sort(np.argsort(-gaps, kind="stable")[: _MAX_RANGES - 1])
    merged = zip(ranges[np.append(0, splits + 1), 0], ranges[np.append(splits, -1), 1])
    return F.expr(
        " OR ".join(f"{column} >= {low} AND {column} <= {high}" for low, high in merged)
    )


def compute_bucket_sort_key(key: str) -> Column:
    """Return Spark's bucketing hash of the key with its bits reversed.

    With a power-of-two bucket count, each bucket holds one contiguous range of sort keys. Sorting
    by this value prunes a key lookup to one page of one file, whereas sorting by the key itself
    leaves a candidate page in every bucket.
    """
    bits = f"lpad(bin(pmod(hash({key}), {2**32})), 32, '0')"
    return F.expr(f"bigint(conv(reverse({bits}), 2, 10))")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` by a single-column DataFrame of at most ``MAX_IN_LIST_VALUES`` keys."""
    [key] = keys_df.columns
    typed_keys_df = keys_df.dropna().select(F.col(key).cast(df.schema[key].dataType))
    lookup_keys = typed_keys_df.select(key, compute_bucket_sort_key(key)).toArrow()
    values, sort_keys = (column.unique().to_pylist() for column in lookup_keys.columns)
    if BUCKET_SORT_KEY_COLUMN in df.columns:
        df = df.filter(
            one_of(BUCKET_SORT_KEY_COLUMN, sort_keys) | F.isnull(BUCKET_SORT_KEY_COLUMN)
        )
    return df.filter(one_of(key, values))


@dataclass(frozen=True)
class IdSet:
    """A DataFrame of distinct numeric ``id`` values, with sorted ``ranges`` that cover them.

    The ranges are used for scan pruning. Unless ``is_exact_filter`` holds, a join with ``rows``
    removes the false positives. The rows are never recomputed, so their sources can safely be
    modified or deleted.
    """

    rows: DataFrame
    ranges: np.ndarray

    def __bool__(self) -> bool:
        return bool(len(self.ranges))

    @classmethod
    def union_of(cls, *id_dfs: DataFrame) -> IdSet:
        return cls.each_of({"ids": reduce(DataFrame.union, id_dfs)})["ids"]

    @classmethod
    def each_of(cls, id_dfs: Mapping[str, DataFrame]) -> dict[str, IdSet]:
        """Build several sets at once, materializing them only if too large for exact ranges."""
        ids_df = named(id_dfs).dropna()
        if (ranges := _compute_exact_ranges(ids_df)) is None:
            return cls.by_name(materialize(ids_df.distinct(), "ids"), list(id_dfs))
        local_df = ids_df.sparkSession.createDataFrame(
            ranges.select(["name", "lowest"])
        )
        return cls._split(local_df.toDF("name", "id"), ranges, list(id_dfs))

    @classmethod
    def by_name(cls, ids_df: DataFrame, names: Sequence[str]) -> dict[str, IdSet]:
        """Build one set per name from a materialized table of distinct (name, id) pairs."""
        ids_df = ids_df.toDF("name", "id")
        ranges = _compute_exact_ranges(ids_df)
        return cls._split(
            ids_df, _compute_coarse_ranges(ids_df) if ranges is None else ranges, names
        )

    @classmethod
    def _split(
        cls, ids_df: DataFrame, ranges: pa.Table, names: Sequence[str]
    ) -> dict[str, IdSet]:
        ranges_by_name = {
            name: ranges.filter(pc.field("name") == name).sort_by("lowest")
            for name in names
        }
        return {
            name: cls(
                ids_df.filter(F.col("name") == name).select("id"),
                np.column_stack([bounds["lowest"], bounds["highest"]]),
            )
            for name, bounds in ranges_by_name.items()
        }


def named(id_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union single-column DataFrames into one with ``name`` and ``id`` columns."""
    labeled_dfs = (df.select(F.lit(name), "*") for name, df in id_dfs.items())
    return reduce(DataFrame.union, labeled_dfs).toDF("name", "id")


def _compute_exact_ranges(ids_df: DataFrame) -> pa.Table | None:
    """Return a single-value range per distinct id, or None if there are too many rows."""
    ranges = (
        ids_df.selectExpr("name", "id AS lowest", "id AS highest")
        .limit(1 << _RANGE_PREFIX_BITS)
        .toArrow()
    )
    return (
        ranges.group_by(ranges.column_names).aggregate([])
        if len(ranges) < 1 << _RANGE_PREFIX_BITS
        else None
    )


def _compute_coarse_ranges(ids_df: DataFrame) -> pa.Table:
    """Return one range for each group of ids that share their leading bits."""
    min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
    prefix = F.shiftright(
        "id", max(0, (max_id - min_id).bit_length() - _RANGE_PREFIX_BITS)
    )
    bounds = F.min("id").alias("lowest"), F.max("id").alias("highest")
    return ids_df.groupBy("name", prefix).agg(*bounds).toArrow()
