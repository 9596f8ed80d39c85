"""Tests for conversation repair. All chat turns here are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows
from visitlore.llm import conversations, jobs, turn_edits

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def brute_force_min_cost(initials, faults):
    """Return the minimum (cost, edit script) over all turn edits and up to two consecutive insertions."""
    insertions = [
        (3 * len(inserted), "I" * len(inserted), inserted)
        for inserted in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for initial, fault in zip(initials, faults):
        penalty = 3 * (fault == "truncated")
        keep_or_relabel = [
            (penalty, "K", initial),
            (3 + penalty, "R", "u"),
            (3 + penalty, "R", "a"),
        ]
        choices += [
            [(4, "D", ""), *keep_or_relabel * (fault in (None, "truncated"))],
            insertions,
        ]
    scripts = (tuple(zip(*script)) for script in product(*choices))
    return min(
        (sum(c), "".join(e))
        for c, e, roles in scripts
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


def build_expected_report(rows):
    """Build the expected report for one conversation using best-first search over edit script strings."""
    rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    messages, faults = [row[2:] for row in rows], []
    for i, (role, text) in enumerate(messages):
        last_char = re.sub(r"[ \t-\r]", "", text)[-1:]
        has_fault = {
            "blank": not last_char,
            "duplicate": messages[i] in messages[:i],
            "cut": last_char not in ".!?",
        }
        faults.append(next((fault for fault in has_fault if has_fault[fault]), None))

    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, script, i, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if i == len(rows) and VALID_ROLE_PATTERN.fullmatch(initials):
            break
        if not re.fullmatch("s?(ua)*u?", initials) or (i, initials[-1:]) in visited:
            continue
        visited.add((i, initials[-1:]))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if i < len(rows):
            penalty, edits = 3 * (faults[i] == "cut"), [*edits, (4, "D", 1, [])]
            if faults[i] in (None, "cut"):
                edits += [
                    (3 + penalty, "R", 1, [(r, messages[i][1])])
                    for r in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, [messages[i]]))
        for edit_cost, op, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, script + op, i + consumed, (*repaired, *emitted)),
            )

    turn_numbers = {turn for is_set, turn, *_ in rows if is_set}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "cut")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        script,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def build_expected_reports(rows):
    ids = {row[0] for row in rows}
    return {
        conv_id: build_expected_report([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in ids
    }


def by_id(report):
    rows = report.collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: row[1:] for row in rows}


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(*map(st.sampled_from, ["suat", [None, *turn_edits.FAULTS]])),
        max_size=3,
    )
)
def test_shortest_path_finds_min_cost_script_with_lexicographic_tie_break(turns):
    layers = [
        *(turn_edits.turn_layer(*turn) for turn in turns),
        turn_edits.last_layer(),
    ]
    path = list(turn_edits.shortest_path(layers, turn_edits.START, turn_edits.ENDED))
    actual = sum(edge.cost for edge in path), "".join(map(turn_edits.letters_of, path))
    assert actual == brute_force_min_cost([t[0] for t in turns], [t[1] for t in turns])


def test_sample_conversation_repairs_match_reference(spark, sample_dir):
    rows = [tuple(row.values()) for row in table(sample_dir, "conversations")]
    assert by_id(
        jobs.conversation_repairs(spark, sample_dir)
    ) == build_expected_reports(rows)


@pytest.mark.parametrize("segment_turns", [3, 16, 512])
def test_repairs_are_independent_of_segment_size(spark, no_broadcasts, segment_turns):
    rng, rows = random.Random(0), []
    roles = ["user", "assistant"] * 5 + ["system", "tool", "admin", "", None]
    for conv_id, size in [
        (None, 20),
        (-1, 150),
        *((n, rng.randint(1, 12)) for n in range(120)),
    ]:
        for _ in range(size):
            text = f"é{rng.randrange(2 * size)}{rng.choice(['.', '.', '!', '? ', '', '.,'])}"
            text = rng.choice([text] * 12 + [None, " \n", "\xa0"])
            turn = rng.choice([rng.randrange(2 * size)] * 9 + [None])
            rows.append((conv_id, turn, rng.choice(roles), text))
    rows += rows[::17]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "conv", "segment", "count"
    )
    edits = conversations.repair(turns, segment_turns=segment_turns)
    assert by_id(conversations.report(edits)) == build_expected_reports(rows)
    segment_sizes = edits.filter("edit != 'I'").groupBy("conv_id", "segment").count()
    assert segment_sizes.filter(f"count > {segment_turns}").isEmpty()


def test_edits_contain_full_text_of_repaired_turns(spark):
    long_text = "word " * 400_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", long_text),
        (1, 2, "assistant", long_text),
    ]
    rows += [
        (1, 5, "assistant", "Yes"),
        (1, 6, "user", "Why?"),
        (2, -(2**63), "user", ""),
    ]
    rows += [(2, 2**63 - 1, "user", " ")]
    edits = conversations.repair(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert collect_sorted_rows(
        edits.filter("conv_id = 1"), "step", "edit", "fault", "role", "text"
    ) == [
        (0, "K", None, "system", "Be brief."),
        (1, "R", None, "user", long_text),
        (2, "D", "duplicate", None, long_text),
        (3, "K", "truncated", "assistant", "Yes"),
        (4, "K", None, "user", "Why?"),
        (5, "I", None, "assistant", ""),
    ]
    reports = by_id(conversations.report(edits, spark.range(2, 4)))
    assert reports[1][:7] == (3, 0, 1, 1, 3, 13, "KRDKKI") and reports[2][0] is None
    assert reports[3] == build_expected_report([])


def test_empty_input_returns_no_rows(spark):
    assert conversations.report(
        conversations.repair(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
