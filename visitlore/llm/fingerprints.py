"""Document fingerprints by content-defined chunking.

A gear hash of the last 16 bytes determines chunk boundaries, so an insertion only moves nearby
boundaries. Chunk lengths are normalised as in FastCDC (Xia et al., 2016): the boundary threshold
is stricter before the average length and looser after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlore.functions.binding import let
from visitlore.llm.arrays import flatten_bytes, map_texts
from visitlore.llm.frames import (
    null_to_empty,
    get_shuffle_partitions,
    stage_final_result,
)
from visitlore.operators.ordering import with_rank

_LENGTH_BITS = 16
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_MAX_ID_RANGES = 1 << 16
_TEXTS_PER_TASK = 1_024


def fingerprint(text: Column | str, average_bytes: int = 64) -> Column:
    """Return a text's sorted distinct chunks, each packed as a 48-bit digest and a 16-bit length.

    The length is in the low bits. Chunk sizes range from a quarter of ``average_bytes`` to four
    times it; the last chunk may be shorter. The fingerprint depends only on the text and covers all
    of it, so it grows with the text's length. Null and empty texts have an empty fingerprint.
    Empty input returns no rows.
    """
    if not 64 <= average_bytes < 1 << _LENGTH_BITS - 2:
        raise ValueError("The average chunk must hold from 64 to 16,383 bytes")
    return map_texts(
        partial(_compute_chunk_sets, average=average_bytes), text, "array<long>"
    )


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the fraction of ``inner``'s bytes in chunks shared with ``outer``, from 0 to 1.

    An empty fingerprint scores 1 against another empty one and 0 otherwise. Nulls propagate.
    """
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(inner, outer)), _total_chunk_bytes(inner)
    )
    return F.coalesce(
        ratio, (F.array_size(inner) + F.array_size(outer) == 0).cast("double")
    )


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return F.lower(
        F.array_join(F.transform(chunks, lambda c: F.lpad(F.hex(c), 16, "0")), "")
    )


def with_next_text(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in descending order of the integer id.

    The last document wraps around to the first. Null texts are treated as empty, null ids sort
    last, and ties are broken by text. Ids are range-partitioned by quantile, and each boundary
    document is replicated to the preceding range, so the texts need only one balanced shuffle.
    A hot id that spans more than one range is sorted separately in slices, and only its first and
    last rows are assigned to a range.
    """
    docs = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), null_to_empty(text).alias("text")
    )
    docs = docs.withColumn("order", F.coalesce("doc_id", F.lit(-(2**63))))
    n_ranges = min(_MAX_ID_RANGES, 8 * get_shuffle_partitions(docs))
    quantiles = F.percentile_approx(
        "order", F.lit(np.arange(1, n_ranges) / n_ranges), 4 * n_ranges
    )
    boundaries, max_id = docs.agg(quantiles, F.max("order")).first()
    upper_bounds, counts = np.unique(
        np.int64([*boundaries, max_id] if boundaries else [0]), return_counts=True
    )
    if not (hot_ids := upper_bounds[counts > 1].tolist()):
        return _fill_next_text_by_range(
            docs.withColumn("next_text", F.lit(None).cast("string")), upper_bounds
        )

    is_hot = F.col("order").isin(hot_ids)
    hot_docs = stage_final_result(
        docs.sparkSession, lambda: _with_next_text_by_id(docs.filter(is_hot)), "crowds"
    )
    boundary_docs = hot_docs.filter("rank = 1 OR next_text IS NULL")
    remaining = docs.filter(~is_hot).unionByName(
        boundary_docs, allowMissingColumns=True
    )
    linked = hot_docs.filter("next_text IS NOT NULL").select(
        "doc_id", "text", "next_text"
    )
    return _fill_next_text_by_range(remaining, upper_bounds).union(linked)


def _with_next_text_by_id(docs: DataFrame) -> DataFrame:
    """Add each row's ``rank`` within its id, and its ``next_text`` (null for the id's last row).

    A unique tiebreaker is added so that even identical rows can be split into slices.
    """
    numbered = docs.withColumn("copy", F.monotonically_increasing_id())
    ranked = with_rank(numbered, "order", ["text", "copy"], _TEXTS_PER_TASK).drop(
        "copy"
    )
    next_rows = ranked.select(
        "order", F.expr("rank - 1 AS rank"), F.expr("text AS next_text")
    )
    return ranked.join(next_rows, ["order", "rank"], "left")


def _fill_next_text_by_range(docs: DataFrame, upper_bounds: np.ndarray) -> DataFrame:
    """Fill and return the rows missing ``next_text``. ``upper_bounds`` has each range's max id."""

    def assign_ranges(bounds: Column) -> Column:
        def bisect(low: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, low + step - 1) < F.col("order"), low + step
            ).otherwise(low)

        def get_target_ranges(range_id: Column) -> Column:
            both_ranges = F.array(range_id, (range_id + 1) % len(upper_bounds))
            return F.when(bounds[range_id] == F.col("order"), both_ranges).otherwise(
                F.array(range_id)
            )

        steps = F.lit(
            [1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))]
        )
        return let(F.aggregate(steps, F.lit(0), bisect), get_target_ranges)

    range_window = Window.partitionBy("range").orderBy(
        "lent", F.desc("order"), "text", "is_open"
    )
    return (
        docs.select(
            "*",
            F.posexplode(let(F.lit(upper_bounds), assign_ranges)).alias(
                "lent", "range"
            ),
        )
        .withColumn("is_open", F.isnull("next_text"))
        .withColumn("next_text", F.lead("text").over(range_window))
        .filter("lent = 0 AND is_open")
        .select("doc_id", "text", "next_text")
    )


def _total_chunk_bytes(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks, F.lit(0).cast("long"), lambda acc, c: acc + c.bitwiseAND(_LENGTH_MASK)
    )


def _compute_chunk_sets(texts: pa.Array, average: int) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Compute hash = (hash << 2) + gear[byte] at every byte, in four doubling steps.
    rolling_hash = _GEAR_TABLE.take(data)
    for span in (1, 2, 4, 8):
        rolling_hash[span:] += rolling_hash[:-span] << 2 * span
    strict_matches = (rolling_hash < 2**31 // average).tobytes()
    loose_matches = (rolling_hash < 2**33 // average).tobytes()
    content = data.tobytes()

    def iter_chunks(start: int, end: int) -> Iterator[int]:
        while start < end:
            target_end = min(end, start + average)
            max_end = min(end, start + 4 * average)
            boundary = (
                strict_matches.find(1, start + average // 4 - 1, target_end) + 1
                or loose_matches.find(1, target_end, max_end) + 1
                or max_end
            )
            digest = xxhash.xxh3_64_intdigest(content[start:boundary]) - 2**63
            yield digest & ~_LENGTH_MASK | boundary - start
            start = boundary

    chunk_sets = [
        sorted(set(iter_chunks(start, end)))
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.array(chunk_sets, pa.list_(pa.int64()))
