"""Row numbering, ranking and exact sampling for groups that may be too large for one task.

A window over such a group would sort it in a single task. These functions split the sort order
into slices, number the rows within each slice, and add the row count of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlore.sources.workspace import materialize, materialize_with_count

# Groups with at most this many narrow rows are not worth slicing.
MAX_SINGLE_TASK_ROWS = 50_000

# Number of narrow rows that one task can sort without spilling.
_ROWS_PER_SORT = 4_000_000
_MAX_BROADCAST_GROUPS = 1 << 16

_MAX_SLICE_BITS = 16
_BITS_PER_PASS = 10


def seeded_hash(seed: int, salt: str, *values: Column | str) -> Column:
    """Return a uniform 64-bit hash of the seed and values. Different salts give independent hashes.

    Unlike ``rand``, it does not depend on row order or partitioning, so retries are deterministic.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *values)


def sample_bottom_n(rows: DataFrame, draw: Column, n: int) -> DataFrame:
    """Return the n rows with the lowest ``draw``, in ascending order.

    The threshold is computed from ``draw`` alone, so that each task does not have to send n full
    rows. The input should therefore be cheap to scan twice.
    """
    lowest = rows.select(draw.alias("draw")).orderBy("draw").limit(n)
    threshold = F.lit(lowest.agg(F.max("draw")).first()[0])
    return rows.where(draw <= threshold).orderBy(draw).limit(n)


def sample_distinct_indices(n: int, k: int, seed: int, salt: str, key: str) -> Column:
    """Uniformly sample k distinct indices below n (Floyd's algorithm), deterministic per key."""

    def append_sample(acc: Column, max_index: Column) -> Column:
        draw = F.pmod(seeded_hash(seed, salt, key, max_index), max_index + 1)
        return F.array_append(
            acc, F.when(F.array_contains(acc, draw), max_index).otherwise(draw)
        )

    max_indices = F.lit(list(range(n - k, n))).cast("array<long>")
    return F.aggregate(max_indices, F.array().cast("array<long>"), append_sample)


def with_random_position(
    rows: DataFrame, key: str, seed: int, salt: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in a seeded random ordering of its group.

    ``key`` must be unique within a group, and the number of groups must be small. Slices are hash
    ranges, so they are balanced for any keys, and the slice count does not affect the result.
    """
    sliced = rows.withColumn("_draw", seeded_hash(seed, salt, *within, key))
    sliced = sliced.withColumn(
        "_slice", F.shiftright("_draw", 64 - slice_bits(rows.sparkSession))
    )
    slice_window = Window.partitionBy(*within, "_slice").orderBy("_draw", key)
    return (
        sliced.withColumn("_step", F.row_number().over(slice_window))
        .join(slice_offsets(sliced, within, "_slice"), [*within, "_slice"])
        .select(*rows.columns, F.expr("slice_start + _step - 1 AS position"))
    )


def slice_bits(spark: SparkSession) -> int:
    """Return log2 of a slice count that spreads evenly across the shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(_MAX_SLICE_BITS, (8 * n_partitions).bit_length())


def slice_offsets(
    rows: DataFrame, within: Sequence[str], slice_column: str
) -> DataFrame:
    """Return ``slice_start`` per group and slice: the row count of the group's preceding slices.

    There must be few groups and slices, since the result is collected and marked for broadcast.
    """
    sizes = rows.groupBy(*within, slice_column).count().toArrow().sort_by(slice_column)
    counts = sizes.to_pandas()
    ends = (counts.groupby(list(within)) if within else counts)["count"].cumsum()
    starts = sizes.append_column(
        "slice_start", pa.array(ends - counts["count"], pa.int64())
    )
    return F.broadcast(rows.sparkSession.createDataFrame(starts.drop("count")))


def exact_sample_predicate(rows: DataFrame, draw: Column, fraction: float) -> Column:
    """Return a predicate that selects exactly ``floor(fraction * n)`` of the n rows.

    It selects the rows with the lowest ``draw``, a ``seeded_hash`` of their key. The threshold is
    found from successively finer hash histograms, so the rows are neither sorted nor shuffled.
    """
    if not 0 <= fraction < 1:
        raise ValueError("The share must be at least 0 and less than 1")
    hashes = rows.select(draw.alias("draw"))
    shift = 64 - _BITS_PER_PASS
    histogram = _hash_histogram(hashes, shift)
    remaining = int(Fraction(str(fraction)) * sum(size for _, size in histogram))
    threshold = -(2**63)
    while remaining:
        for prefix, size in histogram:
            threshold = prefix << shift
            if size > remaining:
                break
            remaining -= size
        if not remaining or not shift:
            break
        boundary_bucket = hashes.where(
            F.shiftright("draw", shift) == threshold >> shift
        )
        shift = max(0, shift - _BITS_PER_PASS)
        histogram = _hash_histogram(boundary_bucket, shift)
    return draw < threshold


def _hash_histogram(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(
        map(tuple, hashes.groupBy(F.shiftright("draw", shift)).count().collect())
    )


def with_rank(
    rows: DataFrame,
    group_key: str,
    order: Sequence[Column | str],
    small: int = MAX_SINGLE_TASK_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Add each row's one-based ``rank`` within its group. ``order`` must not produce ties.

    Groups with more than ``small`` rows are range-partitioned on sampled bounds, which balances the
    slices for any distribution. Each row is sorted once, and the task count scales with the input.
    With ``distinct``, duplicate rows of primitive columns may tie; the same sort deduplicates them.
    """
    materialized, n_rows = materialize_with_count(rows, "unranked")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_args = (
        [n_rows // _ROWS_PER_SORT] if n_rows > n_partitions * _ROWS_PER_SORT else []
    )

    def rank_with_window(df: DataFrame) -> DataFrame:
        df = df.repartition(*partition_args, group_key) if partition_args else df
        window = Window.partitionBy(group_key).orderBy(*order)
        if not distinct:
            return df.withColumn("rank", F.row_number().over(window))
        is_first = F.rank().over(window) == F.row_number().over(window)
        ranked = df.withColumns(
            {"rank": F.dense_rank().over(window), "_is_first": is_first}
        )
        return ranked.where("_is_first").drop("_is_first")

    def rank_with_range_partitions(df: DataFrame, join_strategy: str) -> DataFrame:
        slices = df.repartitionByRange(*partition_args, group_key, *order)
        slices = slices.sortWithinPartitions(group_key, *order)
        slices = (
            slices.mapInArrow(_drop_consecutive_duplicates, slices.schema)
            if distinct
            else slices
        )
        return _rank_in_slices(slices, group_key, join_strategy)

    large = (
        materialized.groupBy(F.col(group_key).alias("_large"))
        .count()
        .where(f"count > {small}")
    )
    if n_rows <= small or large.isEmpty():
        return rank_with_window(materialized)
    large, n_large = materialize_with_count(large.select("_large"), "large-groups")
    if n_large > _MAX_BROADCAST_GROUPS:
        return rank_with_range_partitions(materialized, "merge")
    join_large = partial(
        materialized.join,
        F.broadcast(large),
        F.col(group_key).eqNullSafe(F.col("_large")),
    )
    ranked_large = rank_with_range_partitions(join_large("left_semi"), "broadcast")
    return ranked_large.unionByName(rank_with_window(join_large("left_anti")))


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop rows that equal the previous row, including across batch boundaries."""
    previous_row = None
    for batch in filter(len, batches):
        is_new = np.zeros(len(batch), bool)
        is_new[0] = previous_row is None or not batch[:1].equals(previous_row)
        for column in batch.columns:
            is_new[1:] |= np.asarray(
                pc.not_equal(column[1:], column[:-1]).fill_null(False)
            )
            is_new[1:] |= np.diff(np.asarray(column.is_null()))
        previous_row = batch[-1:]
        yield batch.filter(is_new)


def _rank_in_slices(df: DataFrame, group_key: str, join_strategy: str) -> DataFrame:
    """Add the per-group ``rank`` to rows that are already range-partitioned and sorted."""
    id_columns = {
        "_number": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Sampled range bounds vary between runs; materialize so both reads below see the same slices.
    sliced = materialize(df.withColumns(id_columns), "sliced")
    sliced = sliced.withColumn(
        "_slice", F.struct(F.col(group_key).alias("group"), "_number")
    )
    sizes = sliced.groupBy("_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("_slice.group").orderBy("_slice._number")
    )
    offsets = sizes.select("_slice", (running_total - F.col("last")).alias("_shift"))
    with_offsets = sliced.join(materialize(offsets, "slice-shifts"), "_slice")
    return with_offsets.select(
        *df.columns, F.expr("CAST(_place + _shift AS int) AS rank")
    )
