import random
from collections import defaultdict

from docfill.operators.components import connected_components
from tests.support import collect_as_dict, make_df


def components_in_python(edges):
    members = {}
    for left, right in edges:
        if left != right:
            merged = members.get(left, {left}) | members.get(right, {right})
            members.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, members.values()))


def components_in_spark(spark, edges):
    components_df = connected_components(
        make_df(spark, "x STRING, y STRING", edges), "x", "y"
    )
    members = defaultdict(set)
    for node, component in collect_as_dict(components_df, "node", "component").items():
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_long_chain_with_random_edges_matches_python(spark):
    rng = random.Random(5)
    chain_edges = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(300)]
    random_edges = [
        (f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)
    ]
    edges = [
        *chain_edges,
        *random_edges,
        *random_edges[:5],
        ("loop", "loop"),
        ("", " "),
    ]
    assert components_in_spark(spark, edges) == components_in_python(edges)


def test_high_degree_nodes_with_salted_joins_match_python(spark, as_if_huge):
    edges = [*((f"hub{n % 3}", f"leaf{n}") for n in range(90)), ("leaf0", "leaf1")]
    assert components_in_spark(spark, edges) == components_in_python(edges)
