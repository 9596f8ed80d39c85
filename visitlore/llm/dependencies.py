"""Topological sorting for small dependency graphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class OrderedItem(NamedTuple):
    """An item, the earliest among itself and its dependents, and the first item of its cycle, if any."""

    item: int
    needed_by: int
    cycle: int | None


def topological_sort(dependencies: Sequence[Iterable[int]]) -> Iterator[OrderedItem]:
    """Yield zero-indexed items in topological order, using Tarjan's strongly connected components.

    Input order is preserved, except that a dependency moves up to just before its first dependent.
    Items in a cycle stay together.
    """
    dependencies = [sorted(deps) for deps in dependencies]
    lowlink: dict[int, int] = {}
    for root in (item for item in range(len(dependencies)) if item not in lowlink):
        lowlink[root], scc_stack, dfs_stack = (
            0,
            [root],
            [(root, 0, iter(dependencies[root]))],
        )
        while dfs_stack:
            item, depth, remaining_deps = dfs_stack[-1]
            if (
                next_dep := next(
                    (dep for dep in remaining_deps if dep not in lowlink), None
                )
            ) is not None:
                lowlink[next_dep] = len(scc_stack)
                dfs_stack.append(
                    (next_dep, len(scc_stack), iter(dependencies[next_dep]))
                )
                scc_stack.append(next_dep)
                continue
            dfs_stack.pop()
            lowlink[item] = min([depth, *(lowlink[dep] for dep in dependencies[item])])
            if lowlink[item] == depth:
                component = sorted(scc_stack[depth:])
                del scc_stack[depth:]
                lowlink |= dict.fromkeys(component, len(dependencies))
                cycle_id = (
                    component[0]
                    if len(component) > 1 or item in dependencies[item]
                    else None
                )
                yield from (OrderedItem(member, root, cycle_id) for member in component)
