"""Exact substring deduplication: remove text that occurs earlier in a corpus, using suffix ranks.

A *window* is a substring of ``min_bytes`` bytes within one document. Two windows are equal if their
suffixes have the same rank at that depth (Lee et al., 2022); ``doubling`` computes those ranks.

One row per byte would make every sort about 40 times the size of the corpus. To avoid this,
``segments`` first prunes windows known to be unique, and represents each run of windows by a single
suffix ranked to a greater depth. Bytes are only removed on tied ranks, so hashing cannot cause
false positives. It can cause a false negative if two different segments collide on both their
64-bit anchor and their 64-bit digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlore.functions.binding import unique_column_name
from visitlore.llm.doubling import find_tied_passages, find_tied_suffixes
from visitlore.llm.frames import null_to_empty, stage, stage_final_result, merge_ranges
from visitlore.llm.segments import max_run_bytes, extract_run_passages, suspects

# Long documents are split into overlapping passages of this many windows.
_PASSAGE_WINDOWS = 1 << 15
# Short anchors keep the segment count low on the full corpus; longer ones then prune what remains.
_ANCHOR_SHARES = (0.25, 0.75, 0.96)

_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def with_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_bytes: int = 100
) -> DataFrame:
    """Add a ``repeats`` column of duplicate spans, overwriting any existing column of that name.

    The spans are the sorted, maximal UTF-8 byte ranges ``[start, stop)`` covered by windows that
    also occur earlier: in a document with a smaller id, or at a lower offset in the same text.
    Null, empty and short texts have no spans. Long texts are searched in full across many tasks.
    Null ids sort last, different texts with the same id are ordered by hash, and rows with the same
    id and text count as one document. Empty input returns no rows.
    """
    return _with_spans(docs, "repeats", id_column, text, min_bytes)


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_bytes: int = 100
) -> DataFrame:
    """Remove duplicate spans from each text, dropping rows whose text is entirely duplicated.

    A character is removed if any of its bytes is in a span. Null and empty texts, and all other
    columns, are unchanged.
    """
    spans_col = unique_column_name(docs, "repeats")
    first_span = F.get(spans_col, 0)
    is_full_duplicate = (
        first_span["stop"] - first_span["start"] == F.octet_length(text)
    ).eqNullSafe(True)
    deduped_text = F.when(
        F.isnotnull(text),
        outside(text, spans_col, whole_characters=True).cast("string"),
    )
    docs_with_spans = _with_spans(docs, spans_col, id_column, text, min_bytes)
    return (
        docs_with_spans.filter(~is_full_duplicate)
        .withColumn(text, deduped_text)
        .drop(spans_col)
    )


def outside(
    text: Column | str, spans: Column | str, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of ``text`` that fall outside the sorted ``spans``."""

    def remove_spans(content: bytes, bounds: list[int]) -> bytes:
        chunks = (
            content[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], None])
        )
        if whole_characters and bounds:
            chunks = (chunk.decode(errors="ignore").encode() for chunk in chunks)
        return b"".join(chunks)

    @F.arrow_udf("binary")
    def remove_spans_udf(contents: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, contents.to_pylist(), bounds.to_pylist()), pa.binary()
        )

    bounds = F.flatten(
        F.transform(spans, lambda span: F.array(span["start"], span["stop"]))
    )
    return remove_spans_udf(null_to_empty(text).cast("binary"), bounds)


def find_repeated_windows(
    passages: DataFrame, min_bytes: int, anchor_bytes: Sequence[int]
) -> DataFrame:
    """Return the byte ranges ``[start, stop)`` in each ``doc`` whose windows all occur earlier.

    A passage holds the ``bytes`` at position ``(doc, base)``. Passages are segmented once for each
    length in ``anchor_bytes``, and the remainder is split into individual windows. If
    ``anchor_bytes`` is empty, all suffixes are ranked.
    """
    whole_runs = []
    for length in anchor_bytes:
        runs = stage(suspects(passages, min_bytes, length), "segment-runs")
        run_passages = stage(
            extract_run_passages(passages, runs, min_bytes), "passages"
        )
        whole_runs.append(run_passages.filter("is_whole").drop("is_whole"))
        passages = run_passages.filter("NOT is_whole").drop("is_whole")

    ties = [find_tied_suffixes(passages, min_bytes)]
    if whole_runs:
        ties.append(
            find_tied_passages(
                reduce(DataFrame.union, whole_runs), max_run_bytes(min_bytes)
            )
        )
    return reduce(DataFrame.union, map(_later_occurrences, ties))


def _later_occurrences(ties: DataFrame) -> DataFrame:
    """Return the ranked byte range of every suffix except the first occurrence of each rank."""
    first_per_rank = ties.groupBy("rank").agg(
        F.min(F.struct("doc", "place")).alias("first")
    )
    first_per_rank = first_per_rank.select("first.*", "rank")
    duplicates = ties.join(
        first_per_rank.hint("merge"), first_per_rank.columns, "left_anti"
    )
    return duplicates.selectExpr("doc", "place AS start", "place + depth AS stop")


def _with_spans(
    docs: DataFrame, output_col: str, id_column: str, text: str, min_bytes: int
) -> DataFrame:
    if min_bytes < 2:
        raise ValueError("A repeat must hold at least 2 bytes")
    text_hash = F.xxhash64(null_to_empty(text))
    doc_id = F.coalesce(
        F.col(id_column).cast("long"), 2**63 - 1 - F.shiftrightunsigned(text_hash, 32)
    )
    key_fields = doc_id.alias("doc"), text_hash.bitwiseAND(2**31 - 1).alias("version")
    texts = docs.select(*key_fields, null_to_empty(text).cast("binary").alias("bytes"))
    spans = stage_final_result(
        docs.sparkSession, partial(_find_repeat_spans, texts, min_bytes), "repeats"
    )

    join_key = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "found")
    return (
        docs.withColumn(join_key, F.struct(*key_fields))
        .join(spans.toDF(join_key, spans_col), join_key, "left")
        .withColumn(output_col, F.coalesce(spans_col, F.array().cast(_SPANS_TYPE)))
        .drop(join_key, spans_col)
    )


def _find_repeat_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the duplicate spans of each text that has any, keyed by a ``(doc, version)`` struct.

    ``version`` distinguishes texts with the same id. A passage's ``base`` packs the version into
    its high 32 bits and the passage's offset in the text into its low 32 bits.
    """
    passages = texts.selectExpr(
        "doc",
        f"""inline(transform(sequence(0, length(bytes), {_PASSAGE_WINDOWS}), start -> struct(
            shiftleft(version, 32) + start AS base,
            substring(bytes, start + 1, {_PASSAGE_WINDOWS + min_bytes - 1}) AS bytes)))""",
    )
    anchor_bytes = [max(1, int(fraction * min_bytes)) for fraction in _ANCHOR_SHARES]
    duplicate_ranges = find_repeated_windows(
        passages, min_bytes, anchor_bytes
    ).selectExpr(
        "doc",
        "shiftright(start, 32) AS version",
        f"start % {2**32} AS start",
        f"stop % {2**32} AS stop",
    )
    return (
        merge_ranges(duplicate_ranges, "doc", "version")
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
        .select(F.struct("doc", "version").alias("document"), "spans")
    )
