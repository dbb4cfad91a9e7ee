"""Near copies among vectors, by a pivot-permutation index.

Some hundred vectors serve as reference points.  A vector is described by the
nearest of them, in order.  Sorted by that description, near copies come to lie
together, and tight groups of them become one ball each.  Balls are entered in
inverted lists, one per pair of reference points, so two of them meet only if
they share at least two.  Every meeting is verified with the vectors themselves:
a whole ball at once where its radius allows, else vector by vector.  No list of
all pairs of a group arises.
"""

from __future__ import annotations

import hashlib
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.tables import stored
from sitewatch.operators.components import connected_components

#: Reference points are chosen from a sample of so many vectors, none of them
#: closer to another than the given cosine.
SAMPLE = 4096
PIVOTS = 512
PIVOT_COSINE = 0.7
NEAREST = 8
#: Of 128 random half-spaces two linked vectors lie on different sides of 13 on
#: average, unrelated ones of 50 to 70.  So many are allowed, and so many more
#: per radian of the balls' radii: four standard deviations above the average.
DIFFERENT_SIDES = 26
SIDES_PER_RADIAN = 57
BLOCK = 2048

BALL_COLUMNS = "ball bigint, n bigint, radius double, centre binary, ids binary, copies binary, vectors binary, pivots array<int>, side1 bigint, side2 bigint"
FOUND_COLUMNS = "kind string, ball bigint, other bigint, vec_id bigint, n bigint, vector binary"

PROBE = (("other", "bigint"), ("vec_id", "bigint"), ("n", "bigint"), ("radius", "double"), ("vector", "binary"))


def units(raw: bytes | np.ndarray, dims: int) -> np.ndarray:
    """Vectors of length 1, one per row, in double precision."""
    rows = np.frombuffer(raw).reshape(-1, dims)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows that are no near copies of each other."""
    chosen = np.zeros((0, vectors.shape[1]))
    for v in vectors:
        if len(chosen) < PIVOTS and (chosen @ v < PIVOT_COSINE).all():
            chosen = np.vstack([chosen, v])
    return chosen


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    near = vectors @ pivots.T
    k = min(NEAREST, len(pivots))
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def tight_groups(vectors: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and radius (an angle) of groups in which any two vectors
    have a cosine of ``least`` or more."""
    half = np.arccos(least) / 2 - 1e-7
    near = vectors @ vectors.T >= least
    alone = near.sum(axis=1) == 1
    groups = [(np.array([i]), vectors[i], 0.0) for i in np.flatnonzero(alone)]
    left = ~alone
    while left.any():
        seed = int(np.argmax(left))
        members = np.flatnonzero(near[seed] & left)
        centre = vectors[members].mean(axis=0)
        centre /= np.linalg.norm(centre)
        angles = np.arccos(np.minimum(vectors[members] @ centre, 1))
        inside = angles <= half
        if inside.sum() > 1:
            groups.append((members[inside], centre, float(angles[inside].max()) + 1e-7))
            left[members[inside]] = False
        if left[seed]:
            groups.append((np.array([seed]), vectors[seed], 0.0))
            left[seed] = False
    return groups


def verdicts(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), *[pa.int64()] * 4, pa.binary()]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in FOUND_COLUMNS.split(", ")])


def unpacked(batches):
    """One row per member of a ball."""
    for batch in batches:
        ids = [np.frombuffer(raw, np.int64) for raw in batch.column(2).to_pylist()]
        sizes = [len(i) for i in ids]
        spread = lambda c: np.repeat(batch.column(c).to_numpy(), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (spread(0), spread(1), np.concatenate(ids or [np.zeros(0, np.int64)]))], ["ball", "n", "vec_id"])


def packed_vectors(rows: DataFrame, dims: int) -> DataFrame:
    """``vec_id``, a digest of the vector (``key``) and its components."""

    def packed(batches):
        for batch in batches:
            vectors = [np.pad(np.array(v, float), (0, dims - len(v))).tobytes() for v in batch.column(1).to_pylist()]
            keys = [hashlib.blake2b(v, digest_size=16).digest() for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(vectors, pa.binary())], ["vec_id", "key", "vector"])

    return rows.mapInArrow(packed, "vec_id bigint, key binary, vector binary")


def vector_balls(vectors: DataFrame, pivots: np.ndarray, least: float) -> DataFrame:
    """Tight groups of ``vectors`` (``vec_id``, ``copies``, ``vector``), most of
    them a single one; ``ball`` is the smallest id."""
    dims = pivots.shape[1]
    planes = np.random.default_rng(5).normal(size=(dims, 128))

    def described(batches):
        for batch in batches:
            near = nearest_pivots(units(b"".join(batch.column(2).to_pylist()), dims), pivots) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.int32()))], ["vec_id", "copies", "vector", "pivots"])

    def balls(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for _, block in groupby(enumerate(rows), key=lambda r: r[0] // BLOCK):
            ids, copies, raw = (list(c) for c in zip(*(r for _, r in block)))
            vectors, ids, copies = units(b"".join(raw), dims), np.array(ids), np.array(copies)
            groups = tight_groups(vectors, least)
            centres = np.array([g[1] for g in groups])
            sides = np.packbits(centres @ planes > 0, axis=1).view(np.int64)
            near = nearest_pivots(centres, pivots)
            found = [
                [int(ids[m].min()), int(copies[m].sum()), radius, centre.tobytes(), ids[m].tobytes(), copies[m].tobytes(), vectors[m].tobytes()]
                for m, centre, radius in groups
            ]
            columns = [*zip(*found), [n.tolist() for n in near], sides[:, 0], sides[:, 1]]
            types = [pa.int64(), pa.int64(), pa.float64(), *[pa.binary()] * 4, pa.list_(pa.int32()), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in BALL_COLUMNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    ordered = vectors.mapInArrow(described, "vec_id bigint, copies bigint, vector binary, pivots array<int>")
    ordered = ordered.repartitionByRange("pivots", "vec_id").sortWithinPartitions("pivots", "vec_id")
    return ordered.select("vec_id", "copies", "vector").mapInArrow(balls, BALL_COLUMNS)


def meetings(balls: DataFrame, n_pivots: int) -> DataFrame:
    """Pairs ``ball`` < ``other`` that meet in an inverted list."""
    near = lambda i: F.col("pivots")[i]
    pairs = combinations(range(min(NEAREST, n_pivots)), 2)
    keys = F.array(*(F.struct(F.least(near(i), near(j)), F.greatest(near(i), near(j))) for i, j in pairs))
    lists = balls.select(F.explode(keys if n_pivots > 1 else F.array(F.lit(0))).alias("list"), "ball", "radius", "side1", "side2")
    a, b = lists.alias("a"), lists.alias("b")
    differ = sum(F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in ("side1", "side2"))
    close = differ <= DIFFERENT_SIDES + SIDES_PER_RADIAN * (F.col("a.radius") + F.col("b.radius"))
    met = a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.ball") < F.col("b.ball")) & close)
    return met.select(F.col("a.ball").alias("ball"), F.col("b.ball").alias("other")).distinct()


def verified_links(balls: DataFrame, met: DataFrame, dims: int, least: float) -> DataFrame:
    """Links between vectors of different balls that met: rows with a
    ``vec_id`` count its links (``n``), rows with another ball join two balls."""
    widest = np.arccos(least)

    def meet(batches):
        """Members of a ball (first row) against centres of other balls or
        against single vectors (the rows after it)."""
        rows = (r for b in batches for r in b.to_pylist())
        for ball, own in groupby(rows, key=lambda r: r["ball"]):
            head, found = next(own), []
            ids, copies = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["copies"], np.int64)
            vectors, links = np.frombuffer(head["vectors"]).reshape(-1, dims), np.zeros(len(ids), np.int64)
            for r in own:
                near = vectors @ np.frombuffer(r["vector"])
                if r["vec_id"] is not None:
                    if n := int(copies[near >= least].sum()):
                        found += [("link", ball, r["other"], r["vec_id"], n, None)]
                    continue
                angle = np.arccos(np.clip(near, -1, 1))
                sure = near >= least if r["radius"] == 0 else angle + r["radius"] <= widest - 1e-7
                links += np.where(sure, r["n"], 0)
                if sure.any():
                    found.append(("link", ball, r["other"], None, 0, None))
                if r["radius"]:
                    for i in np.flatnonzero(~sure & (angle - r["radius"] <= widest)).tolist():
                        found.append(("open", r["other"], ball, int(ids[i]), 0, vectors[i].tobytes()))
                if len(found) > BLOCK:
                    yield verdicts(found)
                    found = []
            found += [("link", ball, ball, int(i), int(n), None) for i, n in zip(ids, links) if n]
            yield verdicts(found)

    members = balls.select("ball", F.lit(0).alias("place"), "ids", "copies", "vectors", *(F.lit(None).cast(t).alias(c) for c, t in PROBE))

    def against(probes):
        empty = (F.lit(None).cast("binary").alias(c) for c in ("ids", "copies", "vectors"))
        probes = probes.select("ball", F.lit(1).alias("place"), *empty, *(c for c, _ in PROBE))
        needed = members.join(probes.select("ball").distinct(), "ball", "left_semi")
        ordered = needed.unionByName(probes).repartition("ball").sortWithinPartitions("ball", "place")
        return ordered.mapInArrow(meet, FOUND_COLUMNS)

    centre = [F.col("ball").alias("other"), "n", "radius", F.col("centre").alias("vector"), F.lit(None).cast("bigint").alias("vec_id")]
    first = stored(against(met.union(met.select("other", "ball")).join(balls.select(*centre), "other")), "ball-links")
    opened = first.where("kind = 'open'").withColumn("radius", F.lit(0.0))
    return first.where("kind = 'link'").unionByName(stored(against(opened), "vector-links"))


def near_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of ``least`` or
    more), ``component_id`` (the smallest id reachable by links) and ``kept``
    for every row of ``embeddings`` (``vec_id``, ``embedding``).

    A vector that is null, zero or holds a null or non-finite component links
    with nothing.  Missing dimensions count as 0.  Repeated rows count once.
    No link below ``least`` is found; of the others few are missed."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.where("vec_id is not null")
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    full = packed_vectors(rows.where("vector is not null"), dims)
    full = stored(full.dropDuplicates(["vec_id", "key"]), "vectors")
    different = full.groupBy("key", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    sample = [r["vector"] for r in full.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")).distinct()
    pivots = choose_pivots(units(b"".join(sample), dims))
    balls = stored(vector_balls(different.select("vec_id", "copies", "vector"), pivots, least), "vector-balls")
    met = stored(meetings(balls, len(pivots)), "vector-candidates")
    links = verified_links(balls, met, dims, least)

    # A ball's members all link with each other.
    chains = connected_components(links.where("ball != other").select("ball", "other"))
    inside = balls.select("ball", "n", "ids").mapInArrow(unpacked, "ball bigint, n bigint, vec_id bigint")
    counts = links.where("vec_id is not null").groupBy("vec_id").agg(F.sum("n").alias("more"))
    known = inside.join(counts, "vec_id", "left").join(chains.toDF("ball", "component"), "ball", "left")
    n_links = F.col("n") - 1 + F.coalesce("more", F.lit(0))
    known = known.select("vec_id", n_links.alias("n_links"), F.coalesce("component", "ball").alias("component_id"))
    same = full.select("vec_id", "key").join(different.select("key", F.col("vec_id").alias("same")), "key")
    known = same.join(known.withColumnRenamed("vec_id", "same"), "same").select("vec_id", "n_links", "component_id")
    found = rows.select("vec_id").distinct().join(known, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
