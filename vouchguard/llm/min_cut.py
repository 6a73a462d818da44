"""Minimum-cost binary labeling of a page's graph nodes using maximum flow (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge
    from the node to the sink. Each item in ``edges`` is ``(u, v, capacity)``, where the capacity is the cost
    of separating the two nodes. Flow is pushed along shortest augmenting paths. If a search fails to reach
    the sink, none of the nodes it visited can ever reach it, so later searches skip them.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(supply)

    for start in range(len(supply)):
        while supply[start] > 0 and not is_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if supply[node] < 0:
                    _augment(node, predecessors, supply, residual)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not is_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
    return is_source_side


def _augment(
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path_edges, start = [], end
    while predecessors[start] != start:
        path_edges.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(supply[start], -supply[end], *(residual[u][v] for u, v in path_edges))
    supply[start] -= flow
    supply[end] += flow
    for u, v in path_edges:
        residual[u][v] -= flow
        residual[v][u] += flow
