"""Repair logged conversations so that user and assistant roles alternate and every turn is usable.

A task holds one conversation segment in memory at a time, and most conversations fit in one
segment. For longer ones, each segment's shortest paths are collapsed into a single layer of edges,
those layers are collapsed recursively until one remains, and the shortest path's state at each
segment boundary is propagated back down. The edits are identical to those of a single search over
the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitlore.llm import turn_edits
from visitlore.llm.frames import (
    null_to_empty,
    get_shuffle_partitions,
    stage,
    stage_and_count,
    stage_final_result,
)
from visitlore.llm.turn_edits import (
    DELETE,
    ENDED,
    FAULTS,
    INSERT,
    KEEP,
    START,
    Edge,
    Layer,
)
from visitlore.operators.balance import join_with_skew_handling
from visitlore.operators.ordering import with_rank

SEGMENT_TURNS = 512

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_ORDER = ("turn", "role", "text")
_BATCH_BYTES = 2 << 20

_LAYER_SCHEMA = "segment long, layer array<array<long>>"
_EDIT_SCHEMA = (
    "segment long, step int, edit string, cost long, turn long, given_role string, fault string, "
    "is_out_of_turn boolean, role string, text string"
)


def repair(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return the minimum-cost edits per ``conv_id``, one per row, ordered by ``segment`` and ``step``.

    Each ``edit`` has a ``cost`` and either keeps a turn (K), changes its role (R), deletes it (D),
    or inserts an empty turn (I). All rows except deletions carry the repaired ``role`` and
    ``text``. All rows except insertions carry the original ``turn``, its ``given_role``, its first
    ``fault`` and ``is_out_of_turn``, which flags an invalid role transition from the previous turn.
    Blank turns and duplicates of an earlier role and text are always deleted, and keeping a turn
    that ends mid-sentence costs extra. Roles are compared by their first letter. Cost ties are
    broken by the lexicographic order of the edit codes.

    Null turns sort first, and equal turns are ordered by role and text. Null roles and texts are
    treated as empty, rows with a null id form one conversation, and a repeated row counts as a
    duplicate. Texts are never truncated. An empty table produces no rows, and other columns are
    ignored. ``segment_turns`` limits the turns a task holds in memory and does not affect the edits.
    """
    if segment_turns < 2:
        raise ValueError("A segment must hold at least 2 turns")
    # Wrap the id in a struct to make joins null-safe.
    conv_key = F.struct(F.col(id_column).alias("id"))
    turns_df = turns.select(
        conv_key, F.col(turn).cast("long"), null_to_empty(role), null_to_empty(text)
    )
    turns_df = turns_df.toDF("conv", *_TURN_ORDER)

    def compute_edits() -> DataFrame:
        turn_counts = (
            turns_df.groupBy("conv").count().where(F.col("count") > segment_turns)
        )
        long_convs, n_long = stage_and_count(turn_counts, "long-conversations")
        short_conv_turns = (
            join_with_skew_handling(turns_df, "turn", {"conv": long_convs}, "left_anti")
            if n_long
            else turns_df
        )
        segments = short_conv_turns.selectExpr(
            "*",
            "0L AS segment",
            "true AS is_last",
            "false AS is_known",
            "string(NULL) AS previous_role",
            f"{START} AS source",
            f"{ENDED} AS target",
        )
        if n_long:
            segments = segments.unionByName(
                _split_into_segments(turns_df, long_convs, segment_turns)
            )
        edits = _map_groups(
            segments, ["conv", "segment"], _TURN_ORDER, _edit_segment, _EDIT_SCHEMA
        )
        return edits.select(F.col("conv.id").alias("conv_id"), *edits.columns[1:])

    return stage_final_result(turns.sparkSession, compute_edits, "edits")


def report(edits: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Summarize the output of ``repair`` per conversation: fault counts, ``cost`` and audit trail.

    ``gaps`` counts the turn numbers missing between the minimum and maximum, and is null if the
    count overflows a long. ``illegal`` counts invalid role transitions. ``audit`` concatenates the
    edit codes, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    Conversations in ``ids`` with no edits get zero counts and the digest of the empty string.

    A digest cannot be partially aggregated, so each conversation is streamed through a single task.
    """
    keyed_edits = edits.withColumn("conv", F.struct(F.col("conv_id").alias("id")))
    span_expr = "CAST(max(turn) AS decimal(21)) - min(turn) + 1"
    counts = keyed_edits.groupBy("conv").agg(
        F.expr(
            f"try_cast(coalesce({span_expr} - count(DISTINCT turn), 0) AS long) AS gaps"
        ),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("is_out_of_turn").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    digest_input = keyed_edits.select("conv", "segment", "step", "edit", "role", "text")
    digest_schema = "audit string, repaired_sha256 string"
    digests = _map_groups(
        digest_input, ["conv"], ["segment", "step"], _compute_digest, digest_schema
    )
    summary = counts.join(digests.hint("merge"), "conv")
    if ids is not None:
        expected_convs = ids.toDF("id").distinct().select(F.struct("id").alias("conv"))
        missing_convs = expected_convs.join(
            keyed_edits.select("conv").distinct(), "conv", "left_anti"
        )
        zeros = [F.lit(0)] * (len(counts.columns) - 1)
        summary = summary.union(
            missing_convs.select("conv", *zeros, F.lit(""), F.sha2(F.lit(""), 256))
        )
    return summary.select(F.col("conv.id").alias("conv_id"), *summary.columns[1:])


def _split_into_segments(
    turns_df: DataFrame, long_convs: DataFrame, size: int
) -> DataFrame:
    """Assign the turns of long conversations to a ``segment`` and attach cross-segment context."""
    ranked = with_rank(
        join_with_skew_handling(turns_df, "turn", {"conv": long_convs}, "inner"),
        "conv",
        _TURN_ORDER,
        size,
    )
    segmented = ranked.selectExpr(
        "conv",
        *_TURN_ORDER,
        f"(rank - 1) DIV {size} AS segment",
        f"segment = (count - 1) DIV {size} AS is_last",
        f"rank % {size} = 0 AS ends_segment",
        "struct(conv, role, unhex(sha2(text, 256)) AS digest) AS content",
    )
    segmented = stage(segmented, "segments")
    first_segments = segmented.groupBy("content").agg(
        F.min("segment").alias("first_segment")
    )
    flagged = join_with_skew_handling(
        segmented, "segment", {"content": stage(first_segments, "first-segments")}
    )
    flagged = flagged.withColumn("is_known", F.expr("first_segment < segment"))
    flagged = stage(flagged.drop("content", "first_segment"), "known-turns")

    def collapse_segment(key: tuple, turns: Iterator[dict]) -> Iterator[dict]:
        yield {
            "segment": key[1],
            "layer": turn_edits.collapse_layers(_build_layers(list(turns))),
        }

    layers = _map_groups(
        flagged, ["conv", "segment"], _TURN_ORDER, collapse_segment, _LAYER_SCHEMA
    )
    max_segments = -(-long_convs.agg(F.max("count")).first()[0] // size)
    previous_roles = flagged.where("ends_segment").selectExpr(
        "conv", "segment + 1 AS segment", "role AS previous_role"
    )
    boundaries = _find_boundary_states(layers, max_segments, size).join(
        previous_roles, ["conv", "segment"], "left"
    )
    return flagged.drop("ends_segment").join(
        boundaries.hint("merge"), ["conv", "segment"]
    )


def _find_boundary_states(layers: DataFrame, max_segments: int, size: int) -> DataFrame:
    """Find the shortest path's ``source`` and ``target`` in each segment, given its ``layer``."""

    def parse_layers(rows: Sequence[dict]) -> list[Layer]:
        return [[Edge(*edge) for edge in row["layer"]] for row in rows]

    def collapse_group(key: tuple, rows: Iterator[dict]) -> Iterator[dict]:
        yield {
            "segment": key[1],
            "layer": turn_edits.collapse_layers(parse_layers(list(rows))),
        }

    def resolve_boundaries(key: tuple, rows: Iterator[dict]) -> Iterator[dict]:
        rows = list(rows)
        path = turn_edits.shortest_path(
            parse_layers(rows), rows[0]["source"], rows[0]["target"]
        )
        return (
            {"segment": row["segment"], **edge._asdict()}
            for row, edge in zip(rows, path)
        )

    grouped = layers.withColumn("group", F.expr(f"segment DIV {size}"))
    key = ["conv", "group"]
    if max_segments <= size:
        grouped = grouped.withColumns({"source": F.lit(START), "target": F.lit(ENDED)})
    else:
        grouped = stage(grouped, "layers")
        parent_layers = _map_groups(
            grouped, key, ["segment"], collapse_group, _LAYER_SCHEMA
        )
        boundaries = _find_boundary_states(
            parent_layers, -(-max_segments // size), size
        )
        grouped = grouped.join(
            boundaries.withColumnRenamed("segment", "group").hint("merge"), key
        )
    return _map_groups(
        grouped,
        key,
        ["segment"],
        resolve_boundaries,
        "segment long, source int, target int",
    )


def _build_layers(turns: Sequence[dict]) -> list[Layer]:
    """Build the edit graph layers for one segment, setting each turn's ``fault`` in place."""
    seen = set()
    for turn in turns:
        stripped = turn["text"].rstrip(_WHITE_SPACE)
        content = (turn["role"], turn["text"])
        fault_flags = (
            not stripped,
            turn["is_known"] or content in seen,
            not stripped.endswith(_SENTENCE_ENDS),
        )
        turn["fault"] = next(
            (fault for fault, has_fault in zip(FAULTS, fault_flags) if has_fault), None
        )
        seen.add(content)
    layers = [turn_edits.turn_layer(turn["role"][:1], turn["fault"]) for turn in turns]
    return [*layers, turn_edits.last_layer()] if turns[0]["is_last"] else layers


def _edit_segment(key: tuple, turns: Iterator[dict]) -> Iterator[dict]:
    turns = list(turns)
    previous_role, step = turns[0]["previous_role"], 0
    path = turn_edits.shortest_path(
        _build_layers(turns), turns[0]["source"], turns[0]["target"]
    )
    for turn, edge in zip([*turns, None], path):
        state = edge.source
        for edit_code in turn_edits.letters_of(edge):
            record = {
                "role": turn_edits.expected_role(state),
                "text": "",
                "fault": None,
            }
            if edit_code == INSERT:
                state = turn_edits.state_after_expected_role(state)
            else:
                role = turn["role"]
                is_valid = (
                    previous_role is None
                    or previous_role[:1] + role[:1] in _VALID_ROLE_TRANSITIONS
                )
                new_role = {KEEP: role, DELETE: None}.get(edit_code, record["role"])
                record = turn | {
                    "role": new_role,
                    "given_role": role,
                    "is_out_of_turn": not is_valid,
                }
                previous_role = role
            cost = turn_edits.edit_cost(edit_code, record["fault"])
            yield record | {
                "segment": key[1],
                "step": step,
                "edit": edit_code,
                "cost": cost,
            }
            step += 1


def _compute_digest(key: tuple, edits: Iterator[dict]) -> Iterator[dict]:
    audit = bytearray()
    digest = hashlib.sha256()
    separator = ""
    for edit in edits:
        audit += edit["edit"].encode()
        if edit["edit"] != DELETE:
            digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
    yield {"audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def _map_groups(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[tuple, Iterator[dict]], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's key and sorted rows, returning ``conv`` plus ``output_schema``.

    There are many small groups, so they share Arrow batches, and each group's rows are streamed.
    """
    schema = StructType([df.schema["conv"], *StructType.fromDDL(output_schema)])
    arrow_schema = to_arrow_schema(schema)
    key_getters = [itemgetter(name) for name in key]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for group_key, group_rows in groupby(
            rows, lambda row: tuple(getter(row) for getter in key_getters)
        ):
            for record in func(group_key, group_rows):
                buffer.append(record | {"conv": group_key[0]})
                buffer_bytes += 512 + len(record.get("text", ""))
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    sorted_df = df.repartition(get_shuffle_partitions(df), *key).sortWithinPartitions(
        *key, *order_by
    )
    return sorted_df.mapInArrow(map_partition, schema)
