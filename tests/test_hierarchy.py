import random

import pytest

from tallyhouse.operators.hierarchy import find_roots, compute_subtree_totals
from tests.support import assert_rows, create_df


def tangled() -> dict[int, int | None]:
    """Return a parent map with a deep chain, a star, a long cycle with a tail, short cycles and orphans."""
    rng = random.Random(2)
    cycle = rng.sample(range(1000, 1037), 37)
    return {
        **{n: n - 1 if n else None for n in range(130)},
        **dict.fromkeys(range(200, 300), 5),
        **dict(zip(cycle, cycle[1:] + cycle[:1])),
        **{n: n + 1 for n in range(980, 1000)},
        **{2000: 2000, 2001: 2002, 2002: 2001, 2003: 2000, 2004: -77},
        **{n: rng.randrange(3000, 3210) for n in range(3000, 3200)},
    }


def ring_of_a_power_of_two() -> dict[int, int | None]:
    return {n: (n + 1) % 16 for n in range(16)}


def flat() -> dict[int, int | None]:
    return {1: None, 2: None}


def get_ancestor_path(parents, node) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


HIERARCHY_CASES = pytest.mark.parametrize(
    "case", [tangled, ring_of_a_power_of_two, flat]
)


@HIERARCHY_CASES
def test_find_roots_returns_root_and_depth(spark, case):
    parents = case()
    paths = (get_ancestor_path(parents, node) for node in parents)
    expected = [
        (
            (path[0], None, None)
            if parents[path[-1]] in parents
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert_rows(
        find_roots(create_df(spark, "node bigint, parent bigint", parents.items())),
        expected,
    )


@HIERARCHY_CASES
def test_subtree_totals_count_each_node_once(spark, case):
    parents = case()
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            totals[ancestor] += node + 1
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    nodes_df = create_df(spark, "node bigint, parent bigint, weight bigint", rows)
    assert_rows(compute_subtree_totals(nodes_df, ["weight"]), totals.items())
