"""Optimal binary labelling of a small graph using a minimum s-t cut.

See Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images", JRSS B 51, 1989.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence


def find_source_partition(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest node set that maximises its total gain minus the cost of the cut edges.

    Positive gains are capacities from the source and negative gains are capacities to the sink. Flow is pushed along
    shortest augmenting paths until none remain. The result is the set reachable from the source in the residual graph.
    """
    terminal_capacity = list(gains)
    residual: list[Counter[int]] = [Counter() for _ in terminal_capacity]
    for u, v, cost in edges:
        residual[u][v] += cost
        residual[v][u] += cost

    while True:
        reachable = [
            node for node, capacity in enumerate(terminal_capacity) if capacity > 0
        ]
        parents: dict[int, int | None] = dict.fromkeys(reachable)
        sink_nodes = []
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (
                        sink_nodes if terminal_capacity[neighbour] < 0 else reachable
                    ).append(neighbour)
        if not sink_nodes:
            return set(reachable)

        for sink_node in sink_nodes:
            path, start = [], sink_node
            while (parent := parents[start]) is not None:
                path.append((parent, start))
                start = parent
            flow = min(
                terminal_capacity[start],
                -terminal_capacity[sink_node],
                *(residual[tail][head] for tail, head in path),
            )
            terminal_capacity[start] -= flow
            terminal_capacity[sink_node] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
