"""Near copies of vectors against brute force."""

import math

import numpy as np

from sitewatch.llm.vector_copies import near_vectors

SCHEMA = "vec_id bigint, embedding array<float>, n_links string"


def brute_force(vectors, least):
    ids = sorted(vectors)
    unit = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    near = unit @ unit.T >= least
    component = np.arange(len(ids))
    while (better := np.where(near, component, len(ids)).min(axis=1)).tolist() != component.tolist():
        component = better
    return {i: (int(near[k].sum()) - 1, ids[component[k]]) for k, i in enumerate(ids)}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    normal = lambda *size: rng.normal(size=size)
    vectors = list(normal(700, 24))
    vectors += [normal(24) * 0.9 + v for v in np.repeat(normal(60, 24) * 4, 4, axis=0)]  # few copies, near the limit
    for spread in (0.1, 0.22, 0.28):  # large groups, the last with pairs beyond the limit
        vectors += list(normal(24) + normal(500, 24) * spread)
    vectors += [vectors[0]] * 400 + [vectors[1] * 3, vectors[1] / 7]
    vectors = {int(i): v.astype(np.float32).astype(float) for i, v in zip(rng.permutation(len(vectors)), vectors)}
    rows = [(i, v.tolist(), "x") for i, v in vectors.items()]
    odd = [(9000, None, "x"), (9001, [0.0] * 24, "x"), (9002, [1.0, None], "x"), (9003, [math.nan] * 24, "x"), (9004, [], "x")]
    frame = spark.createDataFrame([*rows, *odd, *rows[:50]], SCHEMA).repartition(7)
    found = {r["vec_id"]: r for r in near_vectors(frame).collect()}
    want = brute_force(vectors, 0.95)
    assert len(found) == len(rows) + len(odd)
    assert all(found[i]["n_links"] <= n for i, (n, _) in want.items())
    assert sum(found[i]["n_links"] for i in want) >= 0.98 * sum(n for n, _ in want.values())
    assert np.mean([found[i]["component_id"] == c for i, (_, c) in want.items()]) > 0.98
    assert all(tuple(found[i]) == (i, 0, i, True) for i, _, _ in odd)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_few_vectors(spark):
    near = lambda rows: sorted(map(tuple, near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert near([]) == []
    assert near([(7, None, "x")]) == [(7, 0, 7, True)]
    assert near([(7, [1.0], "x"), (3, [2.0, 0.1], "x"), (5, [-1.0], "x")]) == [(3, 1, 3, True), (5, 0, 5, True), (7, 1, 3, False)]
