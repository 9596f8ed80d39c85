"""Salt hot keys, which are shared by too many passages for a single task to sort their rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.llm.frames import get_shuffle_partitions

# Hot keys are detected from a sample of the passages. Sampling affects only load balancing.
_SAMPLE_ONE_IN = 100
# Caps the broadcast size. Any key beyond this limit has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def salt_hot_keys(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *key: str,
    min_sampled: int = 20,
    salts_per_task: int = 1,
) -> DataFrame:
    """Return all rows of ``transform(source)`` with hot keys salted.

    Passages are identified by ``doc`` and ``base``. A key is hot if it occurs at least
    ``min_sampled`` times in the sample. Its rows get a negative id in ``crowd``, unique to the key,
    and a ``salt`` that distributes them across tasks. Both columns are null for other rows.
    """
    passage_hash = F.xxhash64("doc", "base")
    key_counts = (
        transform(source.filter(passage_hash % _SAMPLE_ONE_IN == 0))
        .groupBy(*key)
        .count()
    )
    top_keys = (
        key_counts.filter(F.col("count") >= min_sampled)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = top_keys.drop("count").toArrow()
    hot_keys = hot_keys.append_column("crowd", pa.array(-1 - np.arange(len(hot_keys))))
    hot_keys_df = F.broadcast(source.sparkSession.createDataFrame(hot_keys))
    salt = F.when(
        F.isnotnull("crowd"),
        F.pmod(passage_hash, F.lit(salts_per_task * get_shuffle_partitions(source))),
    )
    return (
        transform(source).join(hot_keys_df, list(key), "left").withColumn("salt", salt)
    )
