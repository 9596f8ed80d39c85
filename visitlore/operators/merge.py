"""Last-write-wins merging of keyed rows, ordered by the sequence number ``seq``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    changes: DataFrame, key: Sequence[str], *tie_breakers: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``seq``. A null ``seq`` is the oldest.

    Spark keeps only the top row per key in each task before the shuffle, so hot keys do not cause
    skew.
    """
    newest_first = Window.partitionBy(*key).orderBy(F.desc("seq"), *tie_breakers)
    return (
        changes.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def apply_changes(base: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``base``, removing the keys marked ``deleted``.

    ``changes`` must have one row per key and be newer than every base row. The base is not shuffled
    as long as the changed keys are few enough for Spark to broadcast.
    """
    unchanged = _null_safe_filter_join(base, changes, "left_anti", key=key)
    return unchanged.unionByName(changes.filter("NOT deleted").select(*base.columns))


def merge_newer(
    base: DataFrame, changes: DataFrame, key: Sequence[str], in_buckets: bool = False
) -> DataFrame:
    """Merge two tables with unique keys, keeping the latest row as ``latest_per_key`` does.

    A late-arriving change does not overwrite a newer base row. The base is not shuffled if the
    changed keys are few enough to broadcast, or if it is bucketed by key (``in_buckets``).
    """
    filter_join = partial(_null_safe_filter_join, key=key, in_buckets=in_buckets)
    is_newer = "seq IS NOT NULL AND (other_seq IS NULL OR seq > other_seq)"
    unchanged = filter_join(
        base, changes, "left_anti", "seq IS NULL OR seq <= other_seq"
    )
    newer_base = filter_join(
        base.select(sorted({*key, "seq"})), changes, "left_semi", is_newer
    )
    return unchanged.unionByName(
        _null_safe_filter_join(changes, newer_base, "left_anti", key=key)
    )


def _null_safe_filter_join(
    rows: DataFrame,
    others: DataFrame,
    how: str,
    condition: str | None = None,
    *,
    key: Sequence[str],
    in_buckets: bool = False,
) -> DataFrame:
    """Run a null-safe semi- or anti-join. Bucketed joins require plain equality instead."""
    columns = sorted({*key, "seq"}) if condition else key
    eq_op = "=" if in_buckets else "<=>"
    renamed = others.selectExpr(*(f"{name} AS other_{name}" for name in columns))
    predicates = [f"{name} {eq_op} other_{name}" for name in key] + [
        f"({condition or 'true'})"
    ]
    renamed = renamed.hint("shuffle_hash") if in_buckets else renamed
    return rows.join(renamed, F.expr(" AND ".join(predicates)), how)
