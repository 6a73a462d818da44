"""Test graph algorithms against brute-force references on random graphs with long paths and hubs."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from statistics import mean

import pytest

from tests.support import rows_of
from vouchguard.operators.diffusion import propagate_scores
from vouchguard.operators.graphs import (
    connected_components,
    strong_components,
    find_roots,
)


def reference_strong_components(edges):
    """Return the strongly connected components that have at least two nodes."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start], frontier = {start}, {start}
        while (
            frontier := {node for current in frontier for node in successors[current]}
            - reachable[start]
        ):
            reachable[start] |= frontier
    groups = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    return {group for group in groups if len(group) > 1}


def groups_from_labels(labels_df):
    groups = defaultdict(list)
    for node, label in rows_of(labels_df):
        groups[label].append(node)
    assert all(
        label in nodes and len(nodes) == len(set(nodes))
        for label, nodes in groups.items()
    )
    return set(map(frozenset, groups.values()))


def random_graph_edges(seed):
    """Return sparse random edges plus a hub, a self-loop, a duplicate edge and a long path between two cycles."""
    rng = random.Random(seed)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(100)]
    edges += [(100, spoke) for spoke in range(101, 250)] + [
        (249, 100),
        (300, 300),
        (301, 302),
        (301, 302),
    ]
    return [*edges, *pairwise(range(400, 700)), (402, 400), (699, 600)]


CYCLES = [range(first, first + 3) for first in range(0, 600, 3)] + [range(1000, 1200)]
CYCLE_EDGES = [edge for cycle in CYCLES for edge in pairwise([*cycle, cycle[0]])]
INTER_CYCLE_EDGES = [(first, first + 3) for first in range(0, 600, 3) if first % 15]

# Case name -> (algorithm, session fixture name, edges, expected components).
COMPONENT_CASES = {
    "a long chain": (
        connected_components,
        "spark",
        list(pairwise(range(20_000))),
        {frozenset(range(20_000))},
    ),
    "many circles": (
        strong_components,
        "spark",
        CYCLE_EDGES + INTER_CYCLE_EDGES,
        set(map(frozenset, CYCLES)),
    ),
} | {
    f"{algorithm.__name__} of a tangle in {session}": (
        algorithm,
        session,
        edges,
        reference_strong_components(edges + reverse_edges),
    )
    for algorithm, edges, reverse_edges in [
        (
            connected_components,
            random_graph_edges(1),
            [edge[::-1] for edge in random_graph_edges(1)],
        ),
        (strong_components, random_graph_edges(2), []),
    ]
    for session in ("spark", "spark_at_scale")
}


@pytest.fixture(scope="module")
def found_groups(request):
    """Run all cases concurrently, since their small iterations leave most cores idle."""

    def run_case(algorithm, session, edges):
        return groups_from_labels(
            algorithm(session.createDataFrame(edges, "src int, dst int"))
        )

    with ThreadPoolExecutor(len(COMPONENT_CASES)) as pool:
        yield {
            name: pool.submit(
                run_case, algorithm, request.getfixturevalue(session), edges
            )
            for name, (algorithm, session, edges, _) in COMPONENT_CASES.items()
        }


@pytest.mark.parametrize("name", COMPONENT_CASES)
def test_components_match_reference(found_groups, name):
    assert found_groups[name].result() == COMPONENT_CASES[name][-1]


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(either_spark):
    parents = (
        {0: None, 1000: None}
        | {node: node - 1 for node in range(1, 520)}
        | dict.fromkeys(range(600, 900), 64)
    )
    parents |= {2000: 2003, 2001: 2000, 2002: 2001, 2003: 2002, 2004: 2003, 3000: 3000}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] is None:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        either_spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    assert rows_of(roots_df) == [
        (node, parents[node], *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_propagate_scores_matches_reference(either_spark):
    rng = random.Random(3)
    own_scores = {node: rng.random() for node in range(60)}
    links = {
        (rng.randrange(50), rng.choice([0, rng.randrange(200), rng.randrange(200)]))
        for _ in range(120)
    }
    scores = own_scores
    for _ in range(3):
        means = {
            item: mean(scores[node] for node, other in links if other == item)
            for _, item in links
        }
        neighbour_means = {
            node: [means[item] for other, item in links if other == node]
            or [own_scores[node]]
            for node in own_scores
        }
        scores = {
            node: 0.25 * own_scores[node] + 0.75 * mean(neighbour_means[node])
            for node in own_scores
        }
    scores_df = propagate_scores(
        either_spark.createDataFrame(
            list(own_scores.items()), "node int, own_score double"
        ),
        either_spark.createDataFrame(list(links), "node int, item int"),
        passes=3,
        own_weight=0.25,
    )
    assert {node: score for node, _, score in rows_of(scores_df)} == pytest.approx(
        scores
    )
