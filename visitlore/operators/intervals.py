"""Confidence intervals for the scores of graded runs, using a cluster bootstrap over prompts.

Replies to the same prompt are not independent, so whole prompts are resampled. Prompts with the
same reply count and total points are interchangeable. Spark counts them by that profile, and each
resample is one multinomial draw over the few profiles, so its cost does not grow with run size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.operators.ordering import seeded_hash

CONFIDENCE = 0.95
RESAMPLES = 4_000

_MEASURES = "n_prompts long, n_graded long, score_ratio double, ratio_low double, ratio_high double"


def bootstrap_score_intervals(
    graded: DataFrame,
    group_cols: Sequence[str],
    seed: int,
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Compute each group's mean ``weight`` and its percentile bootstrap confidence interval.

    The bounds are deterministic for a given seed, regardless of row order or partitioning.
    """
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1")
    profiles = (
        graded.groupBy(*group_cols, "prompt_id")
        .agg(F.count("*").alias("replies"), F.sum("weight").alias("points"))
        .groupBy(*group_cols, "replies", "points")
        .agg(F.count("*").alias("prompts"))
        .withColumn("seed", seeded_hash(seed, "bootstrap", *group_cols))
    )

    def compute_interval(group: pa.Table) -> pa.Table:
        group = group.sort_by([("replies", "ascending"), ("points", "ascending")])
        replies, points, prompts = (
            group[c].to_numpy() for c in ("replies", "points", "prompts")
        )
        rng = np.random.default_rng(group["seed"][0].as_py() % 2**64)
        n = prompts.sum()
        samples = (rng.multinomial(n, prompts / n) for _ in range(resamples))
        ratios = [(counts @ points) / (counts @ replies) for counts in samples]
        tail = (1 - confidence) / 2
        low, high = np.quantile(ratios, [tail, 1 - tail], method="inverted_cdf")
        measures = {
            "n_prompts": [n],
            "n_graded": [prompts @ replies],
            "score_ratio": [(prompts @ points) / (prompts @ replies)],
            "ratio_low": [low],
            "ratio_high": [high],
        }
        return pa.table({name: group[name][:1] for name in group_cols} | measures)

    schema = f"{graded.select(*group_cols).schema.toDDL()}, {_MEASURES}"
    return profiles.groupBy(*group_cols).applyInArrow(compute_interval, schema)
