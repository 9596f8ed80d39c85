"""Suffix ranking by distributed prefix doubling (Manber and Myers, 1993).

Each row represents one suffix position. Every iteration pairs its rank at the current depth with
the rank at a later position and sorts the pairs. The sorted positions become the ranks at about
twice the depth. A suffix is discarded once its rank is unique (Dementiev et al., 2008), and
iteration stops when no suffixes remain or the target depth is reached.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlore.llm.crowds import salt_hot_keys
from visitlore.llm.frames import get_shuffle_partitions, stage_and_count

# Up to these depths, a suffix's raw bytes serve as its rank. Dense suffixes (one per byte) overlap
# and duplicate data, so they start at a smaller depth.
_DENSE_LITERAL_DEPTH = 32
_SPARSE_LITERAL_DEPTH = 256
# A hot key is ranked without co-locating its rows, so it can use a low threshold and many salts.
_SALTING_OPTIONS = {"min_sampled": 3, "salts_per_task": 8}


def find_tied_suffixes(passages: DataFrame, depth: int) -> DataFrame:
    """Return suffixes that share their first ``depth`` bytes with another suffix.

    Each passage has ``bytes`` located at ``(doc, base)``, and suffixes never extend past the end of
    their passage. The result has each suffix's ``doc``, its position (``place``), the ``depth`` it
    was ranked to, and a ``rank`` shared by matching suffixes.
    """
    ranks = passages.withColumn("starts", F.length("bytes") - (depth - 1)).filter(
        "starts > 0"
    )
    ranks = ranks.repartition(get_shuffle_partitions(passages), "doc", "base")
    return _rank_by_prefix_doubling(
        ranks.withColumn("depth", F.lit(depth)), depth, _DENSE_LITERAL_DEPTH
    )


def find_tied_passages(passages: DataFrame, max_bytes: int) -> DataFrame:
    """Like ``find_tied_suffixes``, but rank only each passage's first suffix, at full length."""
    ranks = passages.withColumns({"starts": F.lit(1), "depth": F.length("bytes")})
    return _rank_by_prefix_doubling(ranks, max_bytes, _SPARSE_LITERAL_DEPTH)


def _rank_by_prefix_doubling(
    ranks: DataFrame, depth: int, literal_depth: int
) -> DataFrame:
    """Rank the suffixes at the first ``starts`` offsets of each passage."""
    depths = [(depth + 1) // 2, depth]
    while depths[0] > literal_depth:
        depths.insert(0, (depths[0] + 1) // 2)
    shifts = [next_depth - prev_depth for prev_depth, next_depth in pairwise(depths)]

    for step, shift in enumerate(shifts):
        # Later steps read a suffix's ranks only at these offsets from its start.
        needed = reduce(
            lambda acc, delta: acc + [s + delta for s in acc], shifts[step + 1 :], [0]
        )
        build_pairs = (
            partial(_literal_pairs, depth=depths[0]) if step == 0 else _rank_pairs
        )
        build_pairs = partial(build_pairs, shift=shift, needed=needed)
        pairs = salt_hot_keys(ranks, build_pairs, "left", "right", **_SALTING_OPTIONS)
        ranks, n_tied = stage_and_count(_rerank(pairs), "suffix-ranks")
        if not n_tied:
            break
    return ranks.selectExpr("doc", "base + offset AS place", "depth", "rank")


def _literal_pairs(
    passages: DataFrame, depth: int, shift: int, needed: list[int]
) -> DataFrame:
    offsets = ", ".join(
        f"sequence({offset}, {offset} + starts - 1)" for offset in needed
    )
    return (
        passages.selectExpr(
            "*", f"explode(array_distinct(concat({offsets}))) AS offset"
        )
        .withColumn("left", F.expr(f"substring(bytes, offset + 1, {depth})"))
        .withColumn("right", F.expr(f"substring(bytes, offset + {shift + 1}, {depth})"))
        .drop("bytes")
    )


def _rank_pairs(ranks: DataFrame, shift: int, needed: list[int]) -> DataFrame:
    """Pair each suffix's rank with the rank ``shift`` bytes later.

    If the later rank was discarded as unique, the pair is also unique and is dropped.
    """
    offset = F.col("offset")
    stride_window = Window.partitionBy("doc", "base", "depth").orderBy(
        offset % shift, offset
    )
    has_next = F.lead(offset).over(stride_window) == offset + shift
    is_needed = " OR ".join(
        f"offset - {delta} BETWEEN 0 AND starts - 1" for delta in needed
    )
    paired = ranks.withColumn(
        "right", F.when(has_next, F.lead("rank").over(stride_window))
    )
    return paired.filter(F.isnotnull("right") & F.expr(is_needed)).withColumnRenamed(
        "rank", "left"
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Sort the pairs, rank each by the position of its first occurrence, and drop unique pairs.

    A task's pairs and their order are deterministic, so a retry produces the same ranks.
    """
    key_columns = ["left", "right", "salt"]
    key_window = Window.partitionBy(*key_columns)
    return (
        pairs.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .withColumn("sorted_at", F.monotonically_increasing_id())
        .withColumn("rank", F.coalesce("crowd", F.min("sorted_at").over(key_window)))
        .withColumn("n_equal", F.count("*").over(key_window))
        .filter("n_equal > 1 OR crowd IS NOT NULL")
        .select("doc", "base", "offset", "starts", "depth", "rank")
    )
