"""Tests for chat formatting. All chat turns, tools and results here are synthetic."""

import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from visitlore.llm import json_rules
from visitlore.llm.chat import MESSAGES_SCHEMA, format_messages, build_transcripts

LOOKUP_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": "integer", "maximum": 7},
        "units": {
            "type": "array",
            "items": {"anyOf": [{"enum": ["C", 1]}, {"type": "null"}]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"lookup": LOOKUP_TOOL_SCHEMA, "any": True}


def call(call_id, *dep_ids):
    return call_id, "any", json.dumps([{"$result": dep_id} for dep_id in dep_ids])


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", "done", None, call_id


def formatted(spark, rows):
    messages = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "message", "json", "id"
    )
    return format_messages(messages, TOOLS)


def test_orders_calls_after_dependencies_and_results_after_calls(spark, no_broadcasts):
    lookup = "a", "lookup", ' {"days":2.0, "city":"Ulm"}'
    rows = [
        row
        for conv_id in (1, None)
        for row in [
            result(conv_id, 0, "c"),
            (conv_id, 1, "user", "Wie wär’s?\n", None, None),
            make_tool_call_message(
                conv_id, 2, call("c", "a", "b"), call("b", "a"), lookup
            ),
            result(conv_id, 3, "b"),
            (conv_id, 4, "assistant", "x" * 500_000, [], None),
            result(conv_id, 5, "a"),
        ]
    ]
    messages = formatted(spark, rows + rows[:3])
    for row in build_transcripts(messages).collect():
        parsed = json.loads(row.json)["messages"]
        assert row.problems == [] and row.json == json_rules.canonical(
            {"messages": parsed}
        )
        assert [tool_call["id"] for tool_call in parsed[1]["tool_calls"]] == [
            "a",
            "b",
            "c",
        ]
        assert [m.get("tool_call_id") for m in parsed] == [
            None,
            None,
            "a",
            "b",
            "c",
            None,
        ]
        assert (
            '{"arguments":{"city":"Ulm","days":2},"id":"a","name":"lookup"}' in row.json
        )
    parts = (
        build_transcripts(messages, messages_per_part=4)
        .select("part", "n_messages")
        .collect()
    )
    assert sorted(parts) == [(0, 5), (0, 5), (1, 1), (1, 1)]


def test_long_conversation_is_not_split_and_tied_turns_sort_deterministically(spark):
    rows = [(1, n // 3, "user", f"text {n}", None, None) for n in range(600)]
    [transcript], [from_reversed] = (
        build_transcripts(formatted(spark, log)).collect() for log in (rows, rows[::-1])
    )
    indices = [
        int(message["content"][5:])
        for message in json.loads(transcript.json)["messages"]
    ]
    assert transcript == from_reversed and sorted(indices) == list(range(600))
    assert [n // 3 for n in indices] == [n // 3 for n in range(600)]


def link_calls_reference(deps, answered):
    """Return the expected call order and problems, where message n makes call n with dependencies ``deps[n]``."""

    def find_transitive_deps(n):
        visited, frontier = set(), {n}
        while (
            frontier := {m for node in frontier for m in deps[node] if m < len(deps)}
            - visited
        ):
            visited |= frontier
        return visited

    transitive_deps = [find_transitive_deps(n) for n in range(len(deps))]
    order = []
    for n in range(len(deps)):
        order.append(({n} | transitive_deps[n]).difference(*order))
    problems = [
        [
            f"circular_reference {m}"
            for m in dep_ids
            if m < len(deps) and n in transitive_deps[m]
        ]
        + [f"unanswered_call {n}"] * (n not in answered)
        + [f"unknown_reference {m}" for m in dep_ids if m >= len(deps)]
        for n, dep_ids in enumerate(deps)
    ]
    return order, transitive_deps, list(map(sorted, problems))


def test_call_linking_and_ordering_match_reference_on_random_logs(spark):
    rng, logs, rows = random.Random(0), {}, []
    for conv_id in [None, *range(80)]:
        size = rng.randint(1, 12)
        dep_ranges = [
            range(max(0, n - 4), n + rng.choice([1, 1, 3])) for n in range(size)
        ]
        deps = [
            set(rng.choices(candidates, k=rng.randint(0, 2)))
            for candidates in dep_ranges
        ]
        logs[conv_id] = deps, (
            answered := [n for n in range(size) if rng.random() < 0.8]
        )
        rows += [
            make_tool_call_message(conv_id, n or None, call(str(n), *map(str, ids)))
            for n, ids in enumerate(deps)
        ]
        rows += [result(conv_id, rng.randint(-2, 14), str(n)) for n in answered]

    actual = sorted(formatted(spark, rows).collect(), key=lambda row: row.position)
    for conv_id, (deps, answered) in logs.items():
        order, transitive_deps, problems = link_calls_reference(deps, answered)
        messages = [
            (row, json.loads(row.json)) for row in actual if row.conv_id == conv_id
        ]
        calls = {
            int(m["tool_calls"][0]["id"]): row
            for row, m in messages
            if "tool_calls" in m
        }
        call_ids = iter(calls)
        assert [{next(call_ids) for _ in group} for group in order] == order
        for n, row in calls.items():
            assert row.problems == problems[n]
            assert all(
                calls[m].position < row.position
                for m in transitive_deps[n]
                if n not in transitive_deps[m]
            )
        results = {
            int(m["tool_call_id"]): row for row, m in messages if "tool_call_id" in m
        }
        assert sorted(results) == answered
        for n, row in results.items():
            assert (row.position - 1, row.exchange, row.problems) == (
                *[calls[n].position] * 2,
                [],
            )


def test_reports_validation_errors_per_message(spark):
    cases = [
        ((1, None, None, None, None, None), ["unknown_role"]),
        (make_tool_call_message(1, 1, call("a"), None), []),
        (result(1, 2, "a"), []),
        (result(1, 3, "a"), ["unmatched_result a"]),
        (result(2, 4, "a"), ["unmatched_result a"]),
        (result(1, 5, None), ["missing_id"]),
        (
            make_tool_call_message(1, 6, call("a"), call(None)),
            ["missing_id", "repeated_id a"],
        ),
        (
            make_tool_call_message(1, 7, call("b", "a", "c", "z")),
            ["unanswered_call b", "unknown_reference z"],
        ),
        (
            make_tool_call_message(1, 8, call("c", "c")),
            ["circular_reference c", "unanswered_call c"],
        ),
        (
            make_tool_call_message(1, 9, ("d", None, "{")),
            ["malformed_arguments d", "unanswered_call d", "unknown_tool d"],
        ),
        (
            make_tool_call_message(1, 10, ("e", "lookup", None)),
            ["invalid_arguments e $.city: required", "unanswered_call e"],
        ),
        (
            make_tool_call_message(1, 11, ("f", "any", "[" * 900 + "]" * 900)),
            ["unanswered_call f"],
        ),
        (
            make_tool_call_message(1, 12, ("g", "any", "[" * 10**6 + "]" * 10**6)),
            ["unanswered_call g", "unreadable_arguments g"],
        ),
    ]
    rows = formatted(spark, [message for message, _ in cases]).collect()
    assert {row.turn: row.problems for row in rows} == {
        m[1]: problems for m, problems in cases
    }
    assert sorted(row.position for row in rows if row.conv_id == 1) == list(range(12))


def test_empty_input_returns_no_rows(spark):
    assert build_transcripts(formatted(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("arguments", "broken"),
    [
        ({"city": "Ulm", "days": 7.0, "units": ["C", None, 1.0]}, []),
        ({"city": {"$result": "a"}}, []),
        ([], ["$: type"]),
        (
            {"city": "U", "days": 7.5},
            ["$.city: minLength", "$.days: type", "$.days: maximum"],
        ),
        (
            {"city": "Ulm", "days": True, "units": [True]},
            ["$.days: type", "$.units[0]: anyOf"],
        ),
        ({"town": {"$result": "a"}}, ["$.city: required", "$.town: not allowed"]),
    ],
)
def test_validates_arguments_against_schema(arguments, broken):
    assert list(json_rules.violations(arguments, LOOKUP_TOOL_SCHEMA)) == broken


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_rules.check_schema({"properties": {"a": {"oneOf": []}}})


def test_serializes_numbers_and_keys_in_canonical_form():
    value = {"\ufb33": [1e21, 1e20, 1e-7, 1e-6, -0.0, 4.50, 2**60], "😀": '\x0f"/€'}
    assert json_rules.canonical(value) == (
        '{"😀":"\\u000f\\"/€","\ufb33":'
        "[1e+21,100000000000000000000,1e-7,0.000001,0,4.5,1152921504606846976]}"
    )


def test_parses_serializes_and_finds_references_in_deeply_nested_json():
    text = '[{"a":' * 1_000 + '{"$result":"x"}' + "}]" * 1_000
    value = json_rules.parse(text)
    assert json_rules.canonical(value) == text and list(
        json_rules.iter_references(value)
    ) == ["x"]


@pytest.mark.parametrize("text", ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"'])
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        json_rules.parse(text)


SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()


@given(
    st.recursive(
        SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    )
)
def test_canonical_json_round_trips(value):
    assert json_rules.parse(json_rules.canonical(value)) == value
