"""Task balancing utilities: size estimates, repartitioning of small inputs, and salted joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlore.functions.binding import unique_column_name
from visitlore.sources.workspace import materialize

# Below this size per core, a Parquet table may have fewer row groups than there are cores.
_SPLITTABLE_BYTES_PER_CORE = 16 << 20

_SAMPLED_BYTES = 2 << 20
# Rarer keys are left to Spark's adaptive skew handling. This caps hot keys at 1,000 per column.
_MIN_HOT_KEY_FRACTION = 0.001


class HotKeys(NamedTuple):
    """The hashes of a column's most frequent values, and the number of salt buckets for each."""

    hashes: list[int]
    parts: int


def input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's total input size from file listings, without executing it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes (negative if disabled)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold, assuming it is no larger than its input."""
    return input_bytes(df) <= broadcast_limit(df.sparkSession)


def measured(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get its actual size if its input exceeds the broadcast threshold.

    Use this when a DataFrame may be much smaller than its input.
    """
    return df if fits_broadcast(df) else materialize(df, "measured")


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an input too small to be scanned by all cores, before expensive per-row work.

    Large inputs are returned unchanged. Hash partitioning by key is cheaper than round-robin.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = input_bytes(df) < cores * _SPLITTABLE_BYTES_PER_CORE
    return df.repartition(cores, *unique_key) if is_small else df


def linked(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` value appears in ``values``, using a left semi join."""
    return rows.join(values.toDF("_value"), F.expr(f"{column} = _value"), "left_semi")


def join_multiplied(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Apply ``join_with_skew_handling`` to rows produced by a large fan-out, such as search hits.

    Spark estimates their size from their input and might wrongly broadcast them. Unless the other
    table is small, they are materialized first, which also makes hot key detection cheap.
    """
    if fits_broadcast(other):
        return rows.join(F.broadcast(other), key, how)
    return join_with_skew_handling(
        materialize(rows, "multiplied"), ", ".join(rows.columns), {key: other}, how
    )


def crowds(rows: DataFrame, columns: Sequence[str]) -> dict[str, HotKeys]:
    """Detect each column's hot keys: values frequent enough to overload a shuffle partition.

    Columns without hot keys are omitted. Detection uses a sample, which affects only how rows are
    distributed across tasks, never the result.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        rows.sample(min(1.0, _SAMPLED_BYTES / max(1, input_bytes(rows))), seed=0)
        .select(F.posexplode(F.array(*map(F.xxhash64, columns))).alias("place", "hash"))
        .groupBy("place", "hash")
        .count()
        .withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("place"))
        )
        .filter(F.col("share") > max(_MIN_HOT_KEY_FRACTION, 0.25 / partitions))
        .groupBy("place")
        .agg(F.collect_list("hash"), F.max("share"))
    )
    return {
        columns[column_idx]: HotKeys(hashes, math.ceil(8 * max_fraction * partitions))
        for column_idx, hashes, max_fraction in hot_keys.collect()
    }


def join_with_skew_handling(
    rows: DataFrame,
    row_id: str,
    tables_by_key: Mapping[str, DataFrame],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to each table in ``tables_by_key`` on the corresponding join key.

    Tables that pass ``fits_broadcast`` are broadcast. Otherwise, rows with a hot key (including null)
    are salted by ``row_id``, and only their matching rows are replicated to every salt bucket.
    """
    shuffle_keys = [
        key for key, other in tables_by_key.items() if not fits_broadcast(other)
    ]
    hot_keys = crowds(rows, shuffle_keys) if shuffle_keys else {}
    for key, other in tables_by_key.items():
        if key not in hot_keys:
            rows = rows.join(
                other if key in shuffle_keys else F.broadcast(other), key, how
            )
            continue
        hashes, n_buckets = hot_keys[key]
        buckets_expr = (
            f"if(xxhash64({key}) IN ({', '.join(map(str, hashes))}), {n_buckets}L, 1L)"
        )
        salt = unique_column_name(rows, "_salt")
        salted = rows.selectExpr(
            "*", f"pmod(xxhash64({row_id}), {buckets_expr}) AS {salt}"
        )
        replicated = other.selectExpr(
            "*", f"explode(sequence(0L, {buckets_expr} - 1)) AS {salt}"
        )
        rows = salted.join(replicated, [key, salt], how).drop(salt)
    return rows
