"""Minimum-cost edits that make chat turns alternate roles, solved as a shortest-path problem.

The graph has one layer of states per turn. Each edge weight is packed into one big integer: the
cost in the high bits and, below it, the edit codes in a fixed-width field reserved for that turn
and right-padded with zeros. A path's total weight therefore encodes its cost followed by its edit
sequence, so the numeric minimum is the cheapest path, with ties broken lexicographically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
TRUNCATION_COST = 3

# A valid conversation is empty, or an optional system turn followed by user/assistant pairs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, ENDED = range(5)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

# A field holds two octal digits: an optional insertion, then the edit applied to the turn.
_FIELD_BITS = 6


class Edge(NamedTuple):
    source: int
    target: int
    cost: int
    field: int


Layer = Sequence[Edge]


def expected_role(state: int) -> str:
    """Return the role to give a turn that is inserted or reassigned in this state."""
    return "assistant" if state == AFTER_USER else "user"


def state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state, expected_role(state)[0]]


def letters_of(edge: Edge) -> str:
    return "".join(LETTERS[digit - 1] for digit in divmod(edge.field, 8) if digit)


def edit_cost(edit: str, fault: str | None) -> int:
    return COSTS[edit] + TRUNCATION_COST * (
        fault == TRUNCATED and edit in (KEEP, REROLE)
    )


@cache
def turn_layer(initial: str, fault: str | None) -> Layer:
    """Build the edges for a turn whose role starts with the letter ``initial``.

    Two consecutive insertions are never optimal: they either return to the same state or cost more
    than a deletion.
    """
    edges = []
    for source in range(ENDED):
        for prefix, state in (
            ("", source),
            (INSERT, state_after_expected_role(source)),
        ):
            targets = {DELETE: state}
            if fault not in (BLANK, DUPLICATE):
                targets |= {
                    KEEP: _TRANSITIONS.get((state, initial)),
                    REROLE: state_after_expected_role(state),
                }
            edges += [
                _build_edge(source, target, prefix + edit, fault)
                for edit, target in targets.items()
                if target is not None
            ]
    return edges


@cache
def last_layer() -> Layer:
    """Build the edges that end a conversation."""
    final_edits = {START: "", AFTER_USER: INSERT, AFTER_ASSISTANT: ""}
    return [
        _build_edge(source, ENDED, edits, None) for source, edits in final_edits.items()
    ]


def shortest_path(layers: Sequence[Layer], source: int, target: int) -> Iterator[Edge]:
    """Yield the edges of the shortest path between two states, decoded from its total weight."""
    weight = _shortest_distances(layers, source)[target]
    for n_remaining, layer in zip(reversed(range(len(layers))), layers):
        field = weight >> _FIELD_BITS * n_remaining & (1 << _FIELD_BITS) - 1
        yield (
            edge := next(e for e in layer if e.source == source and e.field == field)
        )
        source = edge.target


def collapse_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse layers into shortest-path edges whose fields preserve lexicographic edit order."""
    edges, low_bits = [], _FIELD_BITS * len(layers)
    for source in range(ENDED):
        weights = _shortest_distances(layers, source)
        sorted_targets = sorted(
            weights, key=lambda target: weights[target] & (1 << low_bits) - 1
        )
        edges += [
            Edge(source, t, weights[t] >> low_bits, n)
            for n, t in enumerate(sorted_targets)
        ]
    return edges


def _shortest_distances(layers: Sequence[Layer], source: int) -> dict[int, int]:
    """Return the minimum path weight to each state reachable after the last layer."""
    distances = {source: 0}
    low_bits = _FIELD_BITS * len(layers)
    for shift, layer in zip(range(low_bits - _FIELD_BITS, -1, -_FIELD_BITS), layers):
        next_distances: dict[int, int] = {}
        for state, target, cost, field in layer:
            if state in distances:
                weight = distances[state] + (cost << low_bits | field << shift)
                next_distances[target] = min(weight, next_distances.get(target, weight))
        distances = next_distances
    return distances


def _build_edge(source: int, target: int, edits: str, fault: str | None) -> Edge:
    digits = "".join(str(LETTERS.index(edit) + 1) for edit in edits).ljust(2, "0")
    return Edge(
        source, target, sum(edit_cost(edit, fault) for edit in edits), int(digits, 8)
    )
