"""Filter overlap analysis: what each filter removes in every ordering, and what only it catches.

Each document is evaluated once and its failures are encoded as a bitmask. Documents are counted
per bitmask, and the metrics for every filter ordering are derived from that small aggregate.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.llm.frames import (
    null_to_empty,
    get_shuffle_partitions,
    stage,
    stage_final_result,
)
from visitlore.operators.balance import join_with_skew_handling

# Seven filters give 35,280 steps across all orderings, and each step produces one row per part.
MAX_FILTERS = 7

_DUPLICATES_PER_SALT = 64


def count_failure_combinations(
    docs: DataFrame,
    conditions: Sequence[Column],
    labels: DataFrame | None = None,
    flags: Mapping[str, Column] | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    part: str = "source",
) -> DataFrame:
    """Return the row count ``n`` for each ``part`` and bitmask of ``failed`` filters.

    Bit i of ``failed`` is set when condition i is true. The bit after the last condition's marks
    an exact duplicate: a row with a smaller id, in any part, has the same text. Each entry in
    ``flags`` is a condition on ``labels`` and adds a column counting the rows whose id has at
    least one matching label.

    A null text or part is treated as empty, and a null condition as false. Texts are compared in
    full regardless of length. Repeated rows are each counted, but rows with equal or null ids are
    not marked as duplicates of each other. Empty input returns no rows. Other columns are ignored.
    """
    flags = flags or {}
    doc_key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(null_to_empty(text)).alias("hash")
    )
    bits = (
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )

    def compute_counts() -> DataFrame:
        evaluated = docs.select(
            doc_key, null_to_empty(F.col(part).cast("string")), sum(bits, F.lit(0))
        )
        evaluated = stage(evaluated.toDF("doc", "part", "failed"), "judged")
        duplicates = _find_exact_duplicates(
            docs.select(doc_key, null_to_empty(text)).toDF("doc", "text"), evaluated
        )
        failures = (
            evaluated.filter("failed != 0")
            .select("doc", "failed")
            .union(duplicates.select("doc", F.lit(1 << len(conditions))))
            .groupBy("doc")
            .agg(F.bit_or("failed").alias("failed"))
        )
        counts = evaluated.groupBy("doc", "part").agg(F.count("*").alias("n"))
        counts = counts.join(failures, "doc", "left").fillna(0, "failed")
        if flags:
            flag_values = F.array(*map(F.bool_or, flags.values())).alias("met")
            flags_by_id = labels.groupBy(id_column).agg(flag_values).toDF("id", "met")
            counts = stage(counts.withColumn("id", F.col("doc.id")), "failed")
            counts = join_with_skew_handling(counts, "doc", {"id": flags_by_id})
        flag_counts = (
            F.sum(F.when(F.col("met")[i], F.col("n")).otherwise(0)).alias(name)
            for i, name in enumerate(flags)
        )
        return counts.groupBy("part", "failed").agg(F.sum("n").alias("n"), *flag_counts)

    return stage_final_result(docs.sparkSession, compute_counts, "combinations")


def compute_order_effects(combinations: DataFrame, letters: str) -> DataFrame:
    """Compute metrics per part, ``filter_order`` and ``step`` from ``count_failure_combinations``.

    ``letters`` names the filters, starting at the lowest bit. ``kept`` counts the rows remaining
    after the step and ``removed`` the rows it drops. ``redundant`` counts rows that fail its filter
    but were dropped earlier, and ``unique_fails`` rows that fail only its filter. Each flag's
    ``_lost`` column counts the removed rows with that flag. ``shapley`` sums the filter's removals
    over all orderings; divide it by the number of orderings to get the filter's Shapley value.
    Steps that remove nothing are included.
    """
    if (
        not 0 < len(letters) == len(set(letters)) <= MAX_FILTERS
        or not letters.isalnum()
    ):
        raise ValueError(
            f"Name from 1 to {MAX_FILTERS} filters, each by a letter of its own"
        )
    masks = {letter: 1 << i for i, letter in enumerate(letters)}
    step_records = [
        dict(
            order="".join(order),
            step=i + 1,
            own=masks[letter],
            earlier=sum(map(masks.get, order[:i])),
        )
        for order in permutations(letters)
        for i, letter in enumerate(order)
    ]
    fields = "order: string, step: int, own: int, earlier: int"
    steps = F.from_json(F.lit(json.dumps(step_records)), f"array<struct<{fields}>>")

    def sum_if(condition: str, value: str = "n") -> Column:
        return F.expr(f"sum(if({condition}, {value}, 0))")

    fails_filter = "failed & own != 0"
    is_removed = "failed & own != 0 AND failed & earlier = 0"
    # Among the filters that a row fails, each runs first in the same number of orderings.
    shapley_term = f"n * ({math.factorial(len(letters))} DIV bit_count(failed))"
    flags = combinations.drop("part", "failed", "n").columns
    return (
        combinations.select("*", F.inline(steps))
        .groupBy("part", F.col("order").alias("filter_order"), "step")
        .agg(
            sum_if("failed & (own | earlier) = 0").alias("kept"),
            sum_if(is_removed).alias("removed"),
            sum_if(f"{fails_filter} AND failed & earlier != 0").alias("redundant"),
            sum_if("failed = own").alias("unique_fails"),
            *(sum_if(is_removed, f"`{flag}`").alias(f"{flag}_lost") for flag in flags),
            sum_if(fails_filter, shapley_term).alias("shapley"),
        )
    )


def _find_exact_duplicates(texts: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Return the ``doc`` key of each row whose text also appears under a smaller id.

    Only texts with a repeated hash are candidates, and each is compared with its canonical row
    (smallest id). The number of salts grows with the group size, so the join for a very large
    group is spread across many tasks.
    """
    n_salts = F.least(
        F.ceil(F.count("*") / _DUPLICATES_PER_SALT),
        F.lit(8 * get_shuffle_partitions(texts)),
    )
    hash_counts = evaluated.groupBy("doc.hash").agg(
        F.count("*").alias("n"), n_salts.alias("salts")
    )
    repeated_hashes = stage(hash_counts.filter("n > 1").drop("n"), "repeated-hashes")
    hashed = texts.withColumn("hash", F.col("doc.hash"))
    candidates = stage(
        join_with_skew_handling(hashed, "doc", {"hash": repeated_hashes}, "inner"),
        "suspects",
    )

    salted = candidates.withColumn("salt", F.pmod(F.xxhash64("doc"), "salts")).alias(
        "later"
    )
    canonical = (
        candidates.groupBy("hash", "text", "salts")
        .agg(F.min("doc.id").alias("id"))
        .withColumn("salt", F.explode(F.expr("sequence(0L, salts - 1)")))
        .alias("witness")
    )
    keys_match = " AND ".join(
        f"later.{name} = witness.{name}" for name in ("hash", "salt", "text")
    )
    join_condition = F.expr(f"{keys_match} AND witness.id < later.doc.id")
    return salted.join(canonical.hint("merge"), join_condition, "left_semi").select(
        "doc"
    )
