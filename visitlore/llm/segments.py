"""Candidate selection for suffix ranking, to avoid generating one row per byte.

A window's *anchor* is its minimizer, the substring with the smallest hash (Schleimer et al., 2003).
A *segment* is a run of windows that share an anchor. Equal windows have equal anchors, so:

- a segment whose anchor appears in no other segment already has unique ranks;
- consecutive segments whose digests match one earlier run are ranked as one suffix, as is that run;
- if different segments share an anchor, the first occurrence of each must be split further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.llm.arrays import flatten_bytes, slice_bounds
from visitlore.llm.crowds import salt_hot_keys
from visitlore.llm.frames import merge_ranges

_SEGMENTS_SCHEMA = "doc long, base long, start int, stop int, anchor long, digest long"
_SOURCE_COLUMNS = ("source_doc", "source_base", "shift")
_CANDIDATES_SCHEMA = "doc long, base long, start int, stop int, source_doc long, source_base long, shift int"
# Split runs at multiples of this offset in their source, so many duplicates share few source runs.
_RUN_WINDOWS = 768


def max_run_bytes(width: int) -> int:
    """Return an upper bound on the byte length of a run that has a source."""
    return _RUN_WINDOWS + 2 * width


def suspects(passages: DataFrame, width: int, anchor_bytes: int) -> DataFrame:
    """Return the runs of windows ``[start, stop)`` that are duplicate candidates.

    A run that may be a copy includes its source passage and the ``shift`` to its offset in that
    passage. A run without a source only shares anchors with other runs.
    """
    segment_fn = partial(_split_into_segments, width=width, anchor_bytes=anchor_bytes)
    segments = salt_hot_keys(
        passages, lambda df: df.mapInArrow(segment_fn, _SEGMENTS_SCHEMA), "anchor"
    )
    by_anchor = (
        segments.drop("crowd")
        .repartition("anchor", "salt")
        .sortWithinPartitions("anchor")
    )
    # A retried task may pick a different source, so the source must not be in the partition key.
    candidates = by_anchor.mapInArrow(
        _filter_candidates, _CANDIDATES_SCHEMA
    ).repartition("doc", "base")
    candidates = candidates.withColumn(
        "stretch", F.expr(f"(start + shift) DIV {_RUN_WINDOWS}")
    )
    return merge_ranges(candidates, "doc", "base", *_SOURCE_COLUMNS, "stretch").drop(
        "stretch"
    )


def extract_run_passages(passages: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Extract a passage for each run and each source. ``is_whole`` means it needs no splitting."""
    candidate_runs = runs.selectExpr(
        "doc", "base", "start", "stop", "shift IS NOT NULL AS is_whole"
    )
    source_runs = runs.dropna(subset="shift").selectExpr(
        "source_doc", "source_base", "start + shift", "stop + shift", "true"
    )
    by_passage = candidate_runs.union(source_runs).groupBy("doc", "base")
    by_passage = by_passage.agg(
        F.expr("collect_set(struct(start, stop, is_whole)) AS runs")
    )
    return (
        passages.dropDuplicates(["doc", "base"])
        .join(by_passage, ["doc", "base"])
        .select("*", F.inline("runs"))
        .selectExpr(
            "doc",
            "base + start AS base",
            f"substring(bytes, start + 1, stop - start + {width - 1}) AS bytes",
            "is_whole",
        )
    )


def _filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate candidates from batches of segments sorted by anchor.

    Anchors that are salted or on a batch boundary are always kept, because they may have matches
    in another partition or batch.
    """
    sort_keys = [
        (name, "ascending") for name in ("anchor", "digest", "doc", "base", "start")
    ]
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        is_split = np.asarray(batch["salt"].is_valid()) | np.isin(
            anchors, anchors[[0, -1]]
        )
        batch = batch.append_column("is_split", pa.array(is_split))
        batch = batch.filter(is_split | _has_adjacent_duplicate(anchors)).sort_by(
            sort_keys
        )

        anchors = batch["anchor"].to_numpy()
        digests = batch["digest"].to_numpy()
        is_first = np.append(
            True, (anchors[1:] != anchors[:-1]) | (digests[1:] != digests[:-1])
        )
        is_candidate = ~is_first | np.asarray(batch["is_split"])
        is_candidate[is_first] |= _has_adjacent_duplicate(anchors[is_first])

        first_idx = np.flatnonzero(is_first)[is_first.cumsum() - 1]
        cols = {
            name: batch[name].to_numpy() for name in ("doc", "base", "start", "stop")
        }
        source = (
            cols["doc"][first_idx],
            cols["base"][first_idx],
            cols["start"][first_idx] - cols["start"],
        )
        source = {
            name: pa.array(values, mask=is_first)
            for name, values in zip(_SOURCE_COLUMNS, source)
        }
        yield pa.record_batch(cols | source).filter(is_candidate)


def _has_adjacent_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that equal an adjacent value."""
    equals_next = values[1:] == values[:-1]
    return np.append(equals_next, False) | np.append(False, equals_next)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], width: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for passages in (
        batch[rows] for batch in batches for rows in slice_bounds(batch["bytes"])
    ):
        data, offsets = flatten_bytes(passages["bytes"])
        if len(data) < width:
            continue
        anchors = _find_anchors(data, width, anchor_bytes)
        window_stops = np.maximum(offsets[:-1], offsets[1:] - width + 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[window_stops] = True
        bounds = np.flatnonzero(is_boundary)
        row_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_passage = bounds[:-1] < window_stops[row_idx]
        row_idx = row_idx[in_passage]
        starts = bounds[:-1][in_passage]
        stops = bounds[1:][in_passage]
        content = data.tobytes()
        yield pa.record_batch(
            {
                "doc": passages["doc"].take(row_idx),
                "base": passages["base"].take(row_idx),
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "stop": (stops - offsets[row_idx]).astype(np.int32),
                "anchor": _hash_slices(
                    content, anchors[starts], anchors[starts] + anchor_bytes
                ),
                "digest": _hash_slices(content, starts, stops + width - 1),
            }
        )


def _find_anchors(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Return the start offset of each window's minimum-hash substring, the leftmost on ties."""
    hashes = data.astype(np.uint32)
    for step in _doubling_shifts(anchor_bytes):
        hashes = (hashes[:-step] * np.uint32(0x9E3779B1) + hashes[step:]) * np.uint32(
            0x85EBCA6B
        )
        hashes ^= hashes >> 15
    minimizers = hashes.astype(np.int64) << 32 | np.arange(len(hashes))
    for step in _doubling_shifts(width - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers.astype(np.uint32)


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``length``, at most doubling per step."""
    size = 1
    while size < length:
        yield (step := min(size, length - size))
        size += step


def _hash_slices(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = [
        content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(np.int64)
