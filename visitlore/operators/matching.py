"""Count an answer's claims that match ground-truth appointments, at most one per appointment.

This is a maximum bipartite matching. Identical claims and identical appointments are aggregated
into counts, which turns it into a max-flow problem. A claim with at least as many candidate
appointments as competing claims is always matched, so only contested claims enter the flow graph,
regardless of the size of the ground truth.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlore.operators.balance import join_multiplied
from visitlore.operators.claim_reading import (
    CLAIM_FIELDS,
    MINUTE,
    OTHER_THAN,
    STATUS,
    STUDY,
    TEMPLATE,
)
from visitlore.sources.workspace import materialize

_SOURCE, _SINK = "source", "sink"


def matched_counts(claims: DataFrame, key: str, appointments: DataFrame) -> DataFrame:
    """Return ``n_claimed`` and the maximum matching size ``n_both`` for each answer with claims.

    Both claims and appointments must include their question's ``wanted`` conditions.
    """
    # A null minute is a wildcard: its row counts the group's appointments at any start time.
    minute_or_null = F.explode(F.array_distinct(F.array(F.lit(None), MINUTE))).alias(
        MINUTE
    )
    grouped = appointments.select("wanted", *CLAIM_FIELDS, minute_or_null).groupBy(
        "wanted", *CLAIM_FIELDS, MINUTE
    )
    candidates = grouped.count().withColumn("kind", F.struct(STUDY, STATUS))
    candidates = candidates.withColumn(STUDY, F.explode(F.array(STUDY, F.lit(None))))
    candidates = materialize(
        candidates.select(_pattern(), "kind", "count"), "true-kinds"
    )
    by_status = candidates.groupBy(
        "pattern", F.struct(f"kind.{STATUS}").alias("kind")
    ).sum("count")

    claim = F.struct(STUDY, STATUS, OTHER_THAN, MINUTE).alias("claim")
    claim_counts = claims.groupBy(key, _pattern(), claim).agg(
        F.sum("n").alias("claimed")
    )
    n_competing = F.sum("claimed").over(Window.partitionBy(key, f"pattern.{TEMPLATE}"))
    claim_counts = claim_counts.withColumn("rivals", n_competing)
    status = F.col(f"kind.{STATUS}")
    is_allowed = ~status.eqNullSafe(F.col(f"claim.{OTHER_THAN}"))
    status_matches = is_allowed & (F.coalesce(f"claim.{STATUS}", status) == status)
    claim_stats = materialize(
        join_multiplied(
            claim_counts, by_status.toDF("pattern", "kind", "count"), "pattern", "left"
        )
        .groupBy(claim_counts.columns)
        .agg(
            F.sum(F.when(status_matches, F.col("count")).otherwise(0)).alias("fitting")
        ),
        "claims",
    )

    @F.arrow_udf("long")
    def compute_max_flow(graphs: pa.Array) -> pa.Array:
        return pa.array(map(_max_matching_size, graphs.to_pylist()), pa.int64())

    is_guaranteed = F.col("fitting") >= F.col("rivals")
    contested = (
        join_multiplied(
            claim_stats.filter(~is_guaranteed & (F.col("fitting") > 0)),
            candidates,
            "pattern",
        )
        .filter(status_matches)
        .groupBy(key, f"pattern.{TEMPLATE}")
        .agg(
            F.collect_list(F.struct("claim", "claimed", "kind", "count")).alias("edges")
        )
    )
    return (
        claim_stats.select(
            key,
            "claimed",
            F.when(is_guaranteed, F.col("claimed")).otherwise(0).alias("both"),
        )
        .union(contested.select(key, F.lit(0), compute_max_flow("edges")))
        .groupBy(key)
        .agg(F.sum("claimed").alias("n_claimed"), F.sum("both").alias("n_both"))
    )


def _pattern() -> Column:
    return F.struct("wanted", TEMPLATE, STUDY, MINUTE).alias("pattern")


def _max_matching_size(edges: Sequence[dict]) -> int:
    """Compute the maximum matching size with the Edmonds-Karp max-flow algorithm.

    A claim with a time connects to an appointment kind through a per-minute node, so it can match
    only appointments that start at that time.
    """
    residual: dict[Hashable, dict[Hashable, float]] = defaultdict(dict)
    for edge in edges:
        claim, kind = (tuple(edge[name].values()) for name in ("claim", "kind"))
        residual[_SOURCE][claim] = edge["claimed"]
        if (minute := edge["claim"][MINUTE]) is None:
            residual[claim][kind] = residual[kind][_SINK] = edge["count"]
        else:
            residual[claim][kind, minute] = residual[kind, minute][kind] = edge["count"]
            residual[kind].setdefault(_SINK, math.inf)

    total_flow = 0
    while path := _find_augmenting_path(residual):
        total_flow += (bottleneck := min(residual[tail][head] for tail, head in path))
        for tail, head in path:
            residual[tail][head] -= bottleneck
            residual[head][tail] = residual[head].get(tail, 0) + bottleneck
    return total_flow


def _find_augmenting_path(
    residual: dict[Hashable, dict[Hashable, float]],
) -> list[tuple]:
    parents, queue = {_SOURCE: None}, [_SOURCE]
    for tail in queue:
        for head, capacity in residual[tail].items():
            if capacity > 0 and head not in parents:
                parents[head] = tail
                queue.append(head)
    path, head = [], _SINK
    while parents.get(head):
        path.append((parents[head], head))
        head = parents[head]
    return path
