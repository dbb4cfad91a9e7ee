"""Prefix tree of conversations: which of them begin with the same turns.

A conversation is the path of its turns' digests.  Equal paths are merged
first; the rest is sorted and cut into ranges, so a beginning that very many
conversations share spreads over many tasks.  Each task packs its range into a
double-array trie over dense turn ids (child = BASE[node] + id, valid if
CHECK[child] is the node) and sums up its nodes.  Only nodes on the first and
last path of a range can have members in other ranges; these few are merged
over all tasks.

Turns travel as 16-byte digests with a length.  Those of one conversation are
held by one task; their texts are not.
"""

from __future__ import annotations

import hashlib
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.llm.digests import joined_digests
from sitewatch.llm.tables import stored

#: Turns of different conversations that one task packs, and ids in one row.
TASK_TURNS = 500_000
PIECE_IDS = 50_000
FREE = -1
NODE_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("parent_key", pa.binary())]
    + [("key", pa.binary()), ("path_no", pa.int64()), ("bytes", pa.int64()), ("n_convs", pa.int64())]
    + [("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
)
NODE_COLUMNS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, parent_key binary, key binary, path_no bigint, bytes bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


class Paths(NamedTuple):
    """Sorted, different paths: ids ``codes[start[i]:start[i] + length[i]]``."""

    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Paths with a turn after ``depth`` others, and that turn."""
        rows = np.flatnonzero(self.length > depth)
        return rows, self.codes[self.start[rows] + depth]


class Trie:
    """BASE and CHECK; node 0 is the root."""

    def __init__(self, paths: Paths):
        self.base, self.check, self.lowest = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64), 1
        self.check[0] = 0
        at = np.zeros(len(paths.start), np.int64)
        for depth in range(int(paths.length.max(initial=0))):
            rows, codes = paths.level(depth)
            parents = at[rows]
            new = np.append(True, (parents[1:] != parents[:-1]) | (codes[1:] != codes[:-1]))
            self._place(parents[new], codes[new])
            at[rows] = self.base[parents] + codes

    def _free(self, start: int, count: int) -> np.ndarray:
        """At least ``count`` free cells from ``start`` on."""
        free = np.flatnonzero(self.check[start : start + 4 * count + 1024] == FREE) + start
        while len(free) < count:
            self._grow(len(self.check) + count)
            free = np.flatnonzero(self.check[start:] == FREE) + start
        return free

    def _grow(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check)
        self.base = np.append(self.base, np.zeros(more, np.int64))
        self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Cells for the children (sorted by parent) of one level."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        count = np.diff(np.append(first, len(parents)))
        for a, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            own, start = codes[a : a + n], self.lowest
            offsets = own - own[0]
            if offsets.min() < 0:
                start -= int(offsets.min())
            while True:  # the first free cell that leaves room for all of them
                cells = self._free(start, 64)
                if cells[-1] + offsets.max() >= len(self.check):
                    self._grow(int(cells[-1] + offsets.max()) + 1)
                fits = np.ones(len(cells), bool)
                for offset in offsets.tolist():
                    fits[fits] = self.check[cells[fits] + offset] == FREE
                if fits.any():
                    break
                start = int(cells[-1]) + 1
            cell = int(cells[np.argmax(fits)])
            self.base[parents[a]] = cell - own[0]
            self.check[cell + offsets] = parents[a]
        single = first[count == 1]  # an only child fits everywhere
        cells = self._free(self.lowest, max(1, len(single)))[: len(single)]
        self.base[parents[single]] = cells - codes[single]
        self.check[cells] = parents[single]
        self.lowest = int(self._free(self.lowest, 1)[0])

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by these turns; -1 where there is none."""
        cells = self.base[nodes] + codes
        inside = (cells > 0) & (cells < len(self.check))
        return np.where(inside & (self.check[np.where(inside, cells, 0)] == nodes), cells, -1)


def nodes_of(part: int, table: pa.Table) -> pa.Table:
    """Nodes of a range of paths.  Those on its first and last path have a
    ``key`` and lack what other such nodes add."""
    lists = table["path"].combine_chunks()
    turns = lists.flatten()
    keys = pc.struct_field(turns, "key")
    start = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
    length = np.diff(lists.offsets.to_numpy())
    paths = Paths(keys.dictionary_encode().indices.to_numpy().astype(np.int64), start, length)
    sizes = pc.struct_field(turns, "bytes").to_numpy()
    trie = Trie(paths)

    cells = len(trie.check)
    n_convs, first = np.zeros(cells, np.int64), np.full(cells, np.iinfo(np.int64).max)
    size, depths, ends = np.zeros(cells, np.int64), np.full(cells, -1), np.full(cells, -1)
    own, conv_ids = table["n"].to_numpy(), table["conv_id"].to_numpy()
    at, edges = np.zeros(len(own), np.int64), {0: [0], len(own) - 1: [0]}
    levels = [np.zeros(1, np.int64)]
    n_convs[0], first[0], depths[0] = own.sum(), conv_ids.min(), 0
    ends[at[length == 0]] = np.flatnonzero(length == 0)
    for depth in range(int(length.max(initial=0))):
        rows, codes = paths.level(depth)
        at[rows] = here = trie.step(at[rows], codes)
        np.add.at(n_convs, here, own[rows])
        np.minimum.at(first, here, conv_ids[rows])
        size[here], depths[here] = sizes[start[rows] + depth], depth + 1
        last = length[rows] == depth + 1
        ends[here[last]] = rows[last]
        levels.append(np.unique(here))
        for row, cells_of in edges.items():
            if length[row] > depth:
                cells_of.append(int(at[row]))

    shared = np.zeros(cells, bool)
    shared[[c for cells_of in edges.values() for c in cells_of]] = True
    nodes = np.concatenate(levels)
    parents = trie.check[nodes]
    children = np.bincount(parents[(nodes > 0) & ~shared[nodes]], minlength=cells)
    leaves = np.where(shared, 0, children == 0).astype(np.int64)
    saved = np.where(shared, 0, (n_convs - 1) * size)
    for level in reversed(levels[1:]):
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    digests, prefixes = table["ends"].combine_chunks(), {}

    def rows(nodes, parent_keys, path_no=None, own_keys=None, counted=1):
        parents, n = trie.check[nodes], len(nodes)
        ended = pa.array(np.maximum(ends[nodes], 0), mask=ends[nodes] < 0)
        columns = [first[nodes], depths[nodes], pa.array(first[parents], mask=shared[parents])]
        columns += [pa.array(parent_keys, pa.binary()), pa.array(own_keys or [None] * n, pa.binary())]
        columns += [pa.array([path_no] * n, pa.int64()), size[nodes]]
        columns += [values[nodes] * counted for values in (n_convs, children, leaves, saved)]
        return pa.Table.from_arrays([pa.array(c) for c in columns] + [digests.take(ended)], schema=NODE_SCHEMA)

    found = []
    for side, (row, path) in enumerate(edges.items()):
        total, own_keys = hashlib.sha256(), []
        for depth in range(len(path)):
            if depth:
                total.update(keys[int(start[row]) + depth - 1].as_py())
            own_keys.append(total.digest())
        above, known = [None, *own_keys[:-1]], sum(node in prefixes for node in path)  # from the first path
        for a, b, counted in ((0, known, 0), (known, len(path), 1)):
            found.append(rows(np.array(path[a:b], np.int64), above[a:b], 2 * part + side, own_keys[a:b], counted))
        prefixes |= dict(zip(path, own_keys))
    inner = nodes[~shared[nodes]]
    return pa.concat_tables([rows(inner, [prefixes.get(p) for p in trie.check[inner].tolist()]), *found])


def id_pieces(batches):
    """The ids of equal paths, joined by commas, in pieces."""
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    found, held = [], 0
    for end, own in groupby(rows, key=lambda r: r[0]):
        while ids := [conv_id for _, conv_id in islice(own, PIECE_IDS)]:
            found.append({"id": end, "piece": ids[0], "text": ",".join(map(str, ids))})
            held += len(ids)
            if held > PIECE_IDS:
                yield pa.RecordBatch.from_pylist(found)
                found, held = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found)


def merged_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that several ranges may share, each once, with ``key``.

    What a node adds to those above it is handed up along one of the paths
    that hold it."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    firsts = [F.min(c).alias(c) for c in ("conv_id", "depth", "bytes", "parent_key", "ends_sha256")]
    nodes = edges.groupBy("key").agg(*firsts, *sums, F.min("path_no").alias("owner"))
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("below"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0)))
    nodes = stored(nodes.drop("below"), "shared-nodes")

    adds = nodes.select("key", "owner", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    on_path = edges.select("key", "path_no", "depth").join(adds, "key")
    below = Window.partitionBy("path_no").orderBy(F.desc("depth"))
    own = lambda c: F.sum(F.when(F.col("owner") == F.col("path_no"), F.col(c)).otherwise(0)).over(below).alias(c)
    added = on_path.select("key", own("leaf"), own("saved")).groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    total = lambda c, more: (F.col(c) + F.col(more)).alias(c)
    kept = [c for c in nodes.columns if c not in ("n_leaves", "saved_tokens", "owner", "bytes")]
    return nodes.join(added, "key").select(*kept, total("n_leaves", "leaf"), total("saved_tokens", "saved"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    ``conv_id`` is the smallest conversation that begins so, ``saved_tokens``
    the bytes that need no second reading if beginnings are read once.  A null
    role or text counts as empty.  Turns follow by number, nulls first, equal
    numbers by digest.  ``conversations`` (``conv_id``) may name further ones,
    without turns.  Rows without a ``conv_id`` are ignored."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn"), key.alias("key"), F.octet_length(text).alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("item"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["item"].dataType)))
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("path"))
    paths = paths.select("conv_id", F.transform("path", lambda t: F.struct(t["key"].alias("key"), t["bytes"].alias("bytes"))).alias("path"))
    end = F.sha2(F.array_join(F.transform("path", lambda t: F.hex(t["key"])), ""), 256)
    paths = stored(paths.withColumn("end", end), "conversation-paths")
    size = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TASK_TURNS)

    members = paths.select("end", "conv_id").repartitionByRange(parts, "end", "conv_id").sortWithinPartitions("end", "conv_id")
    ends = joined_digests(members.mapInArrow(id_pieces, "id string, piece bigint, text string"), ",").toDF("end", "ends")
    different = paths.groupBy("end", "path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")).join(ends, "end")
    ranges = different.repartitionByRange(parts, "path").sortWithinPartitions("path")

    def nodes(batches):
        if filled := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(filled)
            yield from nodes_of(table["part"][0].as_py(), table).to_batches(max_chunksize=50_000)

    ranges = ranges.select(F.spark_partition_id().alias("part"), "path", "conv_id", "n", "ends")
    found = stored(ranges.mapInArrow(nodes, NODE_COLUMNS), "conversation-nodes")
    shared = stored(merged_nodes(found.where("key is not null")), "merged-nodes")
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = found.where("key is null")
    linked = inner.where("parent_key is not null").unionByName(shared, allowMissingColumns=True)
    linked = linked.join(above, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns.append(F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return inner.where("parent_key is null").select(*columns).union(linked.select(*columns))
