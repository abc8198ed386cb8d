"""Tests for hierarchies and connected components against pure Python graph traversals."""

from collections import defaultdict
from random import Random

import pytest

from guildhall.operators import components
from guildhall.operators.components import connected_components
from guildhall.operators.frames import create_literal_df
from guildhall.operators.hierarchy import find_ancestors, find_roots, roll_up
from tests.support.graphs import reference_connected_components
from tests.support.results import assert_rows_equal


def make_cycle_with_tail(start, cycle_length, tail_length):
    cycle = {start + i: start + (i + 1) % cycle_length for i in range(cycle_length)}
    return cycle | {
        node: node - 1
        for node in range(start + cycle_length, start + cycle_length + tail_length)
    }


def random_parent_map(seed, size):
    rng = Random(seed)
    return {node: rng.choice([None, -1, *range(size)]) for node in range(size)}


def relabel_nodes(parents):
    new_ids = dict(
        zip(parents, Random(0).sample(range(10_000), len(parents)), strict=True)
    )
    return {new_ids[node]: new_ids.get(parent) for node, parent in parents.items()}


HIERARCHIES = {
    "only roots": {1: None, 2: -1},
    "long chain": relabel_nodes({node: node - 1 for node in range(70)}),
    "only loops": make_cycle_with_tail(0, 1, 0)
    | make_cycle_with_tail(10, 2, 0)
    | make_cycle_with_tail(20, 16, 0),
    "loops with tails": relabel_nodes(
        make_cycle_with_tail(0, 1, 20)
        | make_cycle_with_tail(100, 4, 9)
        | make_cycle_with_tail(200, 37, 3)
    ),
    "random": random_parent_map(seed=3, size=120),
}
parametrize_hierarchies = pytest.mark.parametrize(
    "parents", HIERARCHIES.values(), ids=HIERARCHIES
)


def walk_ancestors(parents, node):
    """Return the path from the node through its ancestors, and whether it reaches a root."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node not in parents


def nodes(spark, parents):
    rows = [
        (node, parents[node], node + 1, node if node % 3 else None) for node in parents
    ]
    return create_literal_df(
        spark, rows, "node bigint, parent bigint, weight bigint, mark bigint"
    )


@parametrize_hierarchies
def test_find_roots(spark, parents):
    traversals = [walk_ancestors(parents, node) for node in parents]
    expected = [
        (p[0], p[-1], len(p) - 1) if has_root else (p[0], None, None)
        for p, has_root in traversals
    ]
    assert_rows_equal(find_roots(nodes(spark, parents)), expected)


@parametrize_hierarchies
def test_find_ancestors(spark, parents):
    expected = [
        (node, ancestor, distance, parents[ancestor] not in parents)
        for node in parents
        for distance, ancestor in enumerate(walk_ancestors(parents, node)[0])
    ]
    assert_rows_equal(find_ancestors(nodes(spark, parents)), expected)


@parametrize_hierarchies
def test_roll_up_counts_each_subtree_node_once(spark, parents):
    subtrees = defaultdict(list)
    for node in parents:
        for ancestor in walk_ancestors(parents, node)[0]:
            subtrees[ancestor].append(node)
    expected = [
        (
            node,
            sum(subtree) + len(subtree),
            max((n for n in subtree if n % 3), default=None),
        )
        for node, subtree in subtrees.items()
    ]
    assert_rows_equal(
        roll_up(nodes(spark, parents), sums=["weight"], maxima=["mark"]), expected
    )


@pytest.mark.parametrize(
    "edges", [50, 1_000_000], ids=["leaves_set_aside", "leaves_carried_along"]
)
def test_connected_components(spark, monkeypatch, edges):
    monkeypatch.setattr(components, "EDGES_WORTH_SETTING_ASIDE", edges)
    rng = Random(4)
    path = rng.sample(range(1000, 2000), 100)
    edge_list = [
        *zip(path, path[1:], strict=False),
        *((3000, leaf) for leaf in range(2900, 3100)),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
        (5000, 5000),
    ]
    expected = [
        (node, min_id)
        for node, min_id in reference_connected_components(edge_list).items()
        if node != min_id
    ]
    edges_df = create_literal_df(spark, edge_list * 2, "first bigint, second bigint")
    assert_rows_equal(connected_components(edges_df, "first", "second"), expected)
