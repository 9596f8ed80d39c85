"""Format tool-calling chat logs as canonical JSON for training.

Logs store messages in arrival order, so a tool result may be far from its call. Calls and results
are hash-joined on the call id, then sorted so that every call follows the calls it depends on, and
every result follows the message that requested it. Validation problems are reported alongside each
message, and no message is dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from visitlore.llm import json_rules
from visitlore.llm.dependencies import topological_sort
from visitlore.llm.frames import stage
from visitlore.llm.json_rules import Schema, canonical
from visitlore.operators.balance import join_with_skew_handling
from visitlore.operators.ordering import with_rank

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
ROLES = ("system", "user", "assistant", "tool")

_STRING_LIST_TYPE = pa.list_(pa.string())
_RENDERED_MESSAGE_TYPE = pa.struct(
    {
        "json": pa.string(),
        "calls": _STRING_LIST_TYPE,
        "uses": _STRING_LIST_TYPE,
        "problems": _STRING_LIST_TYPE,
    }
)

# Explode a message into one row per call id: the call it answers (even if null), the calls it
# makes, and the calls it references.
_MENTIONS_EXPR = """inline(
    array(struct('result' AS kind, 0 AS step, tool_call_id AS id))
    || transform(calls, (id, step) -> struct('call' AS kind, step AS step, id AS id))
    || transform(uses, id -> struct('use' AS kind, 0 AS step, id AS id)))"""
_LINK_PROBLEM_EXPR = """CASE
    WHEN kind = 'call' AND call != struct(message, step) THEN 'repeated_id'
    WHEN kind = 'call' AND result IS NULL THEN 'unanswered_call'
    WHEN kind = 'result' AND NOT result <=> message THEN 'unmatched_result'
    WHEN kind = 'use' AND call IS NULL THEN 'unknown_reference' END"""


def format_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Validate and order messages, and render each as canonical JSON.

    Returns one row per distinct message, with ``conv_id``, ``turn``, a zero-based ``position``,
    ``exchange``, ``json`` and ``problems``.

    ``messages`` must have the columns in ``MESSAGES_SCHEMA``; others are ignored. ``tools`` maps
    each tool to the JSON Schema of its arguments, in which ``{"$result": id}`` references another
    call's result.

    Within a conversation, the first call with an id is matched to the first result with that id. A
    message and the results of its calls form an ``exchange``, identified by its first position.
    Exchanges are sorted by turn, with nulls first and deterministic tie-breaking, except that a
    dependency moves up to just before its first dependent. Rows with a null ``conv_id`` form one
    conversation, duplicate rows are removed, and an empty table produces no rows. Texts are
    preserved in full, including null and empty ones. Null or empty arguments default to ``{}``.

    Each problem starts with its kind: ``unknown_role``, ``unknown_tool``, ``malformed_arguments``,
    ``unreadable_arguments`` (nested too deeply to parse), ``invalid_arguments``, ``missing_id``,
    ``repeated_id``, ``unanswered_call``, ``unmatched_result``, ``unknown_reference`` (no call has
    the id) or ``circular_reference`` (calls or whole messages depend on each other).
    """
    for schema in tools.values():
        json_rules.check_schema(schema)
    content = F.struct("role", "text", "tool_calls", "tool_call_id")
    message_key = F.struct(
        "conv_id", "turn", F.xxhash64(F.to_json(content)).alias("tie")
    )
    rendered = stage(
        messages.select(message_key.alias("message"), content.alias("content"))
        .select(
            "message",
            "content.tool_call_id",
            _render("content", tools).alias("rendered"),
        )
        .select("message", "tool_call_id", "rendered.*"),
        "messages",
    )
    # Link and sort only the message keys, then attach the payloads in a single join.
    keys = rendered.select("message", "calls", "uses", "tool_call_id").distinct()
    mentions = _link_mentions(
        stage(keys.selectExpr("message", _MENTIONS_EXPR), "mentions")
    )
    reorderings = stage(
        _compute_reorderings(
            mentions.where("kind = 'use' AND call.message != message")
        ),
        "moves",
    )

    answered_call = F.expr(
        "max(if(kind = 'result' AND result = message, call, NULL)) AS follows"
    )
    with_leaders = (
        mentions.groupBy("message")
        .agg(
            F.expr(f"collect_set({_LINK_PROBLEM_EXPR} || ' ' || id) AS found"),
            answered_call,
        )
        .withColumn("leader", F.coalesce("follows.message", "message"))
    )
    with_sort_keys = with_leaders.join(reorderings, "leader", "left").selectExpr(
        "message",
        "message.conv_id",
        "leader",
        "if(follows IS NULL AND cycles IS NOT NULL, found || cycles, found) AS found",
        "coalesce(needed_by, leader) AS anchor",
        "coalesce(place, 0) AS place",
        "coalesce(follows.step, -1) AS step",
    )
    ranked = with_rank(
        with_sort_keys, "conv_id", ["anchor", "place", "step"]
    ).selectExpr(
        "message",
        "found",
        "rank - 1 AS position",
        "min(rank - 1) OVER (PARTITION BY leader) AS exchange",
    )
    payloads = (
        rendered.select("message", "json", "problems").repartition("message").distinct()
    )
    return payloads.join(stage(ranked, "positions"), "message").selectExpr(
        "message.conv_id",
        "message.turn",
        "position",
        "exchange",
        "json",
        "sort_array(array_union(problems, found)) AS problems",
    )


def build_transcripts(
    formatted: DataFrame, messages_per_part: int | None = None
) -> DataFrame:
    """Aggregate each conversation into ``{"messages": [...]}``, with ``n_messages`` and ``problems``.

    By default each conversation is one row, with ``part`` 0. For conversations too large for one
    row, ``messages_per_part`` starts a new part after roughly that many messages, without splitting
    an exchange. An empty table produces no rows.
    """
    part_expr = f"exchange DIV {messages_per_part}" if messages_per_part else "0L"
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "json", "problems"))
    )
    transcript_json = F.concat(
        F.lit('{"messages":['), F.array_join(sorted_messages["json"], ","), F.lit("]}")
    )
    return formatted.groupBy("conv_id", F.expr(f"{part_expr} AS part")).agg(
        F.count("*").alias("n_messages"),
        transcript_json.alias("json"),
        F.flatten(sorted_messages["problems"]).alias("problems"),
    )


def _link_mentions(mentions: DataFrame) -> DataFrame:
    """Join each mention of an id to that id's first ``call`` and ``result`` in the conversation."""
    join_key = F.struct("message.conv_id", "id")
    keyed_mentions = mentions.dropna(subset="id").withColumn("address", join_key)
    calls, results = (
        keyed_mentions.where(F.col("kind") == kind) for kind in ("call", "result")
    )
    first_calls = calls.groupBy("address").agg(
        F.min(F.struct("message", "step")).alias("call")
    )
    first_results = results.groupBy("address").agg(F.min("message").alias("result"))
    links = stage(
        first_calls.join(first_results.hint("shuffle_hash"), "address", "left"), "links"
    )
    linked = join_with_skew_handling(
        keyed_mentions, "message", {"address": links}
    ).drop("address")
    return stage(linked.unionByName(mentions.where("id IS NULL"), True), "linked")


def _compute_reorderings(references: DataFrame) -> DataFrame:
    """Compute the new position of each exchange ``leader`` in conversations with forward references.

    A task streams a conversation's references in order and buffers one group at a time: the
    messages between a forward reference and the call it targets, plus any overlapping ranges.
    """
    edges = references.selectExpr(
        "struct(message.conv_id) AS conv",
        "message AS user",
        "call.message AS maker",
        "id",
    )
    forward_ref_convs = stage(
        edges.where("user < maker").select("conv").distinct(), "tangled"
    )
    key_type = to_arrow_type(edges.schema["user"].dataType)
    fields = {
        "leader": key_type,
        "needed_by": key_type,
        "place": pa.int64(),
        "cycles": _STRING_LIST_TYPE,
    }
    schema = pa.schema(fields)

    def reorder_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_group in _group_overlapping_edges(
            edge for batch in batches for edge in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(
                list(_resolve_dependency_order(edge_group)), schema
            )

    return (
        join_with_skew_handling(edges, "user", {"conv": forward_ref_convs}, "left_semi")
        .repartition("conv")
        .sortWithinPartitions(
            F.least(edges["user"], "maker"), edges["user"] > F.col("maker")
        )
        .mapInArrow(reorder_partition, from_arrow_schema(schema))
    )


def _message_sort_key(message: dict) -> tuple:
    """Return a sort key for a message that matches Spark's nulls-first ordering."""
    return tuple((value is not None, value or 0) for value in message.values())


def _group_overlapping_edges(edges: Iterator[dict]) -> Iterator[list[dict]]:
    group, group_end = [], ()
    for edge in chain(edges, [None]):
        consumer, producer = (
            _message_sort_key(edge[endpoint]) if edge else None
            for endpoint in ("user", "maker")
        )
        if group and (edge is None or min(consumer, producer) > group_end):
            yield [
                member
                for member in group
                if _message_sort_key(member["user"]) <= group_end
            ]
            group = []
        if edge and (group or consumer < producer):
            group.append(edge)
            group_end = max(group_end, producer)


def _resolve_dependency_order(edges: list[dict]) -> Iterator[dict]:
    messages = {
        _message_sort_key(edge[endpoint]): edge[endpoint]
        for edge in edges
        for endpoint in ("user", "maker")
    }
    index_by_key = {key: index for index, key in enumerate(sorted(messages))}
    sorted_messages = [messages[key] for key in index_by_key]
    dependencies = [defaultdict(set) for _ in index_by_key]
    for edge in edges:
        dependencies[index_by_key[_message_sort_key(edge["user"])]][
            index_by_key[_message_sort_key(edge["maker"])]
        ].add(edge["id"])
    order = list(topological_sort(dependencies))
    cycle_by_item = {entry.item: entry.cycle for entry in order}
    for position, (item, needed_by, cycle) in enumerate(order):
        cyclic_deps = (
            dep
            for dep in dependencies[item]
            if cycle is not None and cycle_by_item[dep] == cycle
        )
        cycles = [
            f"circular_reference {call_id}"
            for dep in cyclic_deps
            for call_id in dependencies[item][dep]
        ]
        yield dict(
            leader=sorted_messages[item],
            needed_by=sorted_messages[needed_by],
            place=position,
            cycles=cycles,
        )


def _render(content: Column | str, tools: Mapping[str, Schema]) -> Column:
    @F.arrow_udf(from_arrow_type(_RENDERED_MESSAGE_TYPE))
    def render_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [_render_message(tools, **fields) for fields in messages.to_pylist()],
            _RENDERED_MESSAGE_TYPE,
        )

    return render_batch(content)


def _render_message(
    tools: Mapping[str, Schema],
    role: str | None,
    text: str | None,
    tool_calls: list[dict | None] | None,
    tool_call_id: str | None,
) -> dict:
    """Return one message's JSON, call ids, references and the problems detectable in isolation."""
    problems = [] if role in ROLES else ["unknown_role"]
    if role == "tool" and tool_call_id is None:
        problems.append("missing_id")
    calls, refs_per_call = [], []
    for call in filter(None, tool_calls or ()):
        arguments, references, call_problems = _arguments(call, tools)
        calls.append(call | {"arguments": arguments})
        refs_per_call.append(references)
        problems += call_problems

    call_ids = [call["id"] for call in calls]
    index_by_id = {
        call_id: index for index, call_id in reversed(list(enumerate(call_ids)))
    }
    order = list(
        topological_sort(
            [map(index_by_id.get, refs & index_by_id.keys()) for refs in refs_per_call]
        )
    )
    problems += [
        f"circular_reference {call_ids[entry.item]}"
        for entry in order
        if entry.cycle is not None
    ]
    calls = [calls[entry.item] for entry in order]
    optional = {"tool_calls": calls or None, "tool_call_id": tool_call_id}
    fields = {"role": role, "content": text} | {
        k: v for k, v in optional.items() if v is not None
    }
    return {
        "json": canonical(fields),
        "calls": [call["id"] for call in calls],
        "uses": sorted(set().union(*refs_per_call).difference(call_ids)),
        "problems": problems,
    }


def _arguments(
    call: dict, tools: Mapping[str, Schema]
) -> tuple[object, set[str], list[str]]:
    """Return a call's parsed arguments (raw text on failure), referenced call ids and problems."""
    problems = ["missing_id"] if call["id"] is None else []
    if call["name"] not in tools:
        problems.append(f"unknown_tool {call['id']}")
    try:
        arguments = json_rules.parse(call["arguments"] or "{}")
    except (ValueError, RecursionError) as error:
        kind = "malformed" if isinstance(error, ValueError) else "unreadable"
        return call["arguments"], set(), [*problems, f"{kind}_arguments {call['id']}"]
    violations = json_rules.violations(arguments, tools.get(call["name"], True))
    problems += [
        f"invalid_arguments {call['id']} {violation}" for violation in violations
    ]
    return arguments, set(json_rules.iter_references(arguments)), problems
