"""Exact top-k inner products over an impact-ordered index.

Vectors are stored in blocks.  A block's index holds posting segments, one per
dimension and quantised impact (size of the component), in descending order of
impact.  Queries add up segments level by level.  What is still missing is at
most the product of the norms of the rest, which proves for ever more vectors
that they cannot be among the best.  Those that can be are rescored exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.llm.tables import stored

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 256
IMPACT_LEVELS = 8
#: Share of a block's vectors that is cheaper to rescore than to rule out.
RESCORED_SHARE = 0.02
BLOCK_SCHEMA = "ids binary, vectors binary, dims int"


class ImpactIndex(NamedTuple):
    levels: list[list[tuple[int, np.ndarray, np.ndarray]]]  # per impact level: dimension, vectors, components
    rest: list[np.ndarray]  # per level: norm of what lower levels still hold, by vector


def whole_components(vector: Column, scale: float = 256.0) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is
    null or holds a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def impact_index(vectors: np.ndarray, levels: int = IMPACT_LEVELS) -> ImpactIndex:
    """Posting segments of a block (one row per vector) by falling impact."""
    size = np.abs(vectors)
    step = size.max(initial=0) / levels or 1
    level = np.minimum((size / step).astype(np.int64), levels - 1)
    square = vectors.astype(float) ** 2
    segments, rest = [], []
    for impact in range(levels - 1, -1, -1):
        at = level == impact
        segments.append([(d, rows, vectors[rows, d]) for d in range(vectors.shape[1]) if len(rows := np.flatnonzero(at[:, d]))])
        rest.append(np.sqrt(np.where(level < impact, square, 0).sum(axis=1)))
    return ImpactIndex(segments, rest)


def best_of_block(
    index: ImpactIndex, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector id and score of each query's ``k`` best in the block."""
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    # Partial sums are whole numbers, exact in single precision up to 2^24.
    largest = norms.max(initial=0) * np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0))
    kind = np.float32 if largest * np.sqrt(vectors.shape[1]) < 1 << 24 else np.float64
    sums, by_dim = np.zeros((len(ids), len(queries)), kind), queries.T.astype(kind)
    possible = np.ones(sums.shape, bool)
    top = min(k + 1, len(ids))  # one more: a query may find itself
    for segments, rest in zip(index.levels, index.rest):
        for dim, rows, components in segments:
            sums[rows] += components.astype(kind)[:, None] * by_dim[dim]
        slack = rest[:, None] * norms * 1.0001 + largest * 1e-6
        least = np.partition(sums - slack, len(ids) - top, axis=0)[len(ids) - top]
        possible = sums + slack >= least
        if possible.mean() <= RESCORED_SHARE:
            break
    query, row = np.nonzero(possible.T)
    other = ids[row] != query_ids[query]
    query, row = query[other], row[other]
    score = np.empty(len(row), np.int64)
    for a in range(0, len(row), 1 << 17):
        part = slice(a, a + (1 << 17))
        score[part] = np.einsum("ij,ij->i", vectors[row[part]], queries[query[part]])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best = rank < k
    return query_ids[query[best]], ids[row[best]], score[best]


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (``vec_id``, ``vector``) as blocks of up to ``size`` vectors;
    shorter vectors are filled up with zeros."""

    def pack(batches):
        ids, vectors = [], []

        def block():
            dims = max(map(len, vectors))
            matrix = np.zeros((len(vectors), dims), np.int64)
            for row, vector in zip(matrix, vectors):
                row[: len(vector)] = vector
            return pa.RecordBatch.from_pydict(
                {"ids": [np.array(ids, np.int64).tobytes()], "vectors": [matrix.tobytes()], "dims": pa.array([dims], pa.int32())}
            )

        for batch in batches:
            lists = batch.column(1)
            values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for vec_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids.append(vec_id)
                vectors.append(values[a:b])
                if len(ids) == size:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return rows.mapInArrow(pack, BLOCK_SCHEMA)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """For each query row its ``k`` best other rows by inner product of the
    whole-number vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id.  Rows without a usable vector take no part; a
    repeated row never finds its own id.  Missing dimensions count as 0."""
    usable = vectors.select("vec_id", whole_components(F.col("embedding"), scale).alias("vector"), is_query.alias("asks"))
    # Repeated rows would take the places of others among a block's best.
    usable = usable.where("vector is not null and vec_id is not null").dropDuplicates(["vec_id", "vector"])
    usable = stored(usable, "whole-vectors")
    n = usable.count()
    parts = max(1, -(-n // BLOCK_VECTORS))
    spread = usable.repartition(parts, F.xxhash64("vec_id")).select("vec_id", "vector")
    blocks = stored(packed(spread, BLOCK_VECTORS).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    asks = usable.where("asks").select("vec_id", "vector")
    asks = asks.repartition(max(1, -(-asks.count() // BLOCK_QUERIES)), F.xxhash64("vec_id"))
    asks = packed(asks, BLOCK_QUERIES).select(F.col("ids").alias("q_ids"), F.col("vectors").alias("queries"), F.col("dims").alias("q_dims"))
    # Every block of vectors meets every block of queries.
    keys = [r["block"] for r in blocks.select("block").collect()]
    asks = asks.withColumn("block", F.explode(F.lit(keys) if keys else F.array().cast("array<bigint>")))
    pairs = blocks.join(asks, "block").select("block", "ids", "vectors", "dims", "q_ids", "queries", "q_dims")

    def search(batches):
        current, index = None, None
        for batch in batches:
            for row in batch.to_pylist():
                dims = max(row["dims"], row["q_dims"])
                widen = lambda raw, d: np.pad(np.frombuffer(raw, np.int64).reshape(-1, d) if d else np.zeros((0, 0), np.int64), ((0, 0), (0, dims - d)))
                ids, matrix = np.frombuffer(row["ids"], np.int64), widen(row["vectors"], row["dims"])
                if current != (row["block"], dims):
                    current, index = (row["block"], dims), impact_index(matrix)
                found = best_of_block(index, ids, matrix, np.frombuffer(row["q_ids"], np.int64), widen(row["queries"], row["q_dims"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
