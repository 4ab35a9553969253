"""Optimal binary labelling of the nodes of a small graph using max-flow/min-cut."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def label_by_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the fewest True labels.

    A positive score is the cost of labelling a node False (its source-to-node capacity). A negative score gives the
    cost of labelling it True (its node-to-sink capacity). An edge `(u, v, cost)` adds its cost if the labels differ.

    Flow is pushed along shortest augmenting paths. A node with excess but no path to the sink stays on the source side
    of the cut, as does every node reachable from it. Later searches skip those nodes, which keeps long pages fast.
    """
    excess = list(scores)
    residual: list[dict[int, int]] = [defaultdict(int) for _ in excess]
    for u, v, cost in edges:
        residual[u][v] += cost
        residual[v][u] += cost
    labels = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[dict[int, int], int | None]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                return predecessors, node
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in predecessors and not labels[neighbour]:
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        return predecessors, None

    def push_flow(start: int, end: int, predecessors: dict[int, int]) -> None:
        path, node = [], end
        while node != start:
            path.append((predecessors[node], node))
            node = predecessors[node]
        flow = min(excess[start], -excess[end], *[residual[u][v] for u, v in path])
        excess[start] -= flow
        excess[end] += flow
        for u, v in path:
            residual[u][v] -= flow
            residual[v][u] += flow

    for start in range(len(excess)):
        while excess[start] > 0 and not labels[start]:
            visited, end = find_augmenting_path(start)
            if end is not None:
                push_flow(start, end, visited)
            else:
                for node in visited:
                    labels[node] = True
    return labels
