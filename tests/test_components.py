"""Connected components against a plain union of sets, and what links sites."""

import random
from sitewatch.operators.components import connected_components


def components_of(edges):
    groups = {}
    for a, b in edges:
        joined = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(joined, joined)
    return {node: min(group) for node, group in groups.items()}


def test_random_graph_and_a_long_chain(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [(1000 + i, 1001 + i) for i in range(150)]
    frame = spark.createDataFrame([*edges, (7, None), (5000, 5000)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert found == components_of([(a, b) for a, b in edges if a != b])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
