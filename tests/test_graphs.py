import random
from itertools import pairwise

from keymend import combine_id_maps, connected_groups, resolve_chains
from tests.support import row_multiset, collect_id_map

EDGE_SCHEMA = "a bigint, b bigint"


def follow_chain(start, targets):
    visited, current = set(), start
    while targets.get(current) not in (None, current):
        if current in visited:
            return start, None, None, True
        visited.add(current)
        current = targets[current]
    return start, current, len(visited), False


def reference_connected_components(edges) -> list[set]:
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return components


def test_resolves_chains_and_flags_cycles(table):
    chain = dict(pairwise(random.Random(1).sample(range(1000, 9000), 130)))
    cycles = {1: 2, 2: 1, 10: 11, 11: 12, 12: 10, 13: 10, 14: 13}
    targets = {**chain, **cycles, 20: 20, 21: 20, 30: None, 31: 30}
    resolved = resolve_chains(table(EDGE_SCHEMA, *targets.items()), "a", "b")
    assert row_multiset(resolved) == row_multiset(
        follow_chain(start, targets) for start in targets
    )


def test_resolves_chains_with_hot_target(table, shuffled):
    targets = {**dict.fromkeys(range(100, 200), 1), 1: 2, 2: 3}
    resolved = resolve_chains(table(EDGE_SCHEMA, *targets.items()), "a", "b")
    assert row_multiset(resolved) == row_multiset(
        follow_chain(start, targets) for start in targets
    )


def test_connected_components_match_reference(table):
    rng = random.Random(2)
    path_edges = list(pairwise(rng.sample(range(-500, 500), 60)))
    star_edges = [(5000, leaf) for leaf in range(4950, 5050) if leaf != 5000]
    edges = (
        path_edges
        + star_edges
        + [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(70)]
    )
    actual = connected_groups(
        table(EDGE_SCHEMA, *edges, *edges[:5], (7000, 7000), (7001, None)), "a", "b"
    )
    assert row_multiset(actual) == row_multiset(
        (node, min(component))
        for component in reference_connected_components(edges)
        for node in component - {min(component)}
    )


def test_combine_id_maps_picks_lowest_id_even_if_it_is_a_duplicate(table, shuffled):
    id_map = [(1, 50), (60, 50), (70, 55), (90, 80)]
    redirects = [(60, 70), (100, 101), (55, 56)]
    combined = combine_id_maps(
        table("after_id bigint, before_id bigint", *id_map),
        table(EDGE_SCHEMA, *redirects, (5, 5), (6, None)),
        "a",
        "b",
    )
    assert row_multiset(combined) == row_multiset(
        (node, min(component), len(component))
        for component in reference_connected_components(id_map + redirects)
        for node in component
    )


def test_empty_maps(table):
    assert not row_multiset(resolve_chains(table(EDGE_SCHEMA), "a", "b"))
    assert not collect_id_map(connected_groups(table(EDGE_SCHEMA), "a", "b"))
