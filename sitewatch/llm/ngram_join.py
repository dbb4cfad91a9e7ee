"""Near copies by the Jaccard similarity of word n-grams, without loss.

The order of all n-grams is cut into fragments (vertical partitioning).  A
fragment receives only the part of each document that falls into it and counts
how many of its n-grams other documents share.  Summed over the fragments, this
rules out every document too little of which occurs elsewhere.  The rest is
joined on its rarest shared n-grams: two sets as similar as asked must share one
of them.  Documents connected that way are compared as a group; their partial
overlaps are again counted fragment by fragment and summed per pair.  Only the
links that hold a group together are returned, so a group of thousands of near
copies does not become millions of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.tables import lookup_side, stored
from sitewatch.llm.text import Slice, mixed, slices, word_hashes, words
from sitewatch.operators.components import connected_components

WORDS = 5
#: Least similarity in percent.
SIMILAR = 75
#: N-grams that a task gathers before it hands them to the fragments.
GATHERED = 1_000_000
#: N-grams of one fragment at most, on average: what a task holds at once.
FRAGMENT_GRAMS = 1_000_000
#: Fragments whose parcels are handed on together.
HANDED_ON = 64
#: Sets that are compared with each other at once.
GROUP_SETS = 1024
FRAGMENT_COLUMNS = 2048

_PLACES = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def ngram_sets(part: Slice, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text of a slice.  A text with
    fewer words is one n-gram of all of them; one without words has none."""
    at = words(part)
    h = word_hashes(part, at)
    full = max(0, len(h) - n + 1)
    grams = mixed(sum((h[k : full + k] * _PLACES[k] for k in range(n)), np.zeros(full, np.uint64)))
    cuts = np.searchsorted(at.row, np.arange(len(part.bounds))).tolist()
    sets = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= n:
            own = np.sort(grams[a : b - n + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:  # the count of words keeps it apart from full n-grams
            short = (h[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short], np.uint64)) if b > a else grams[:0])
    return sets


def set_key(own: np.ndarray) -> int:
    """A 64-bit key that equal sets share, as a signed number."""
    sums = np.array([own.sum(dtype=np.uint64), np.bitwise_xor.reduce(own, initial=np.uint64(0)), len(own)], np.uint64)
    return int(mixed((sums * _PLACES[:3]).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def set_keys(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    def keys(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = ngram_sets(part, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_key(s) for s in sets], pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "set_key"],
                )

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    return rows.mapInArrow(keys, "doc_id bigint, n_shingles bigint, set_key bigint")


#: N-grams of several sets: for each set its key, size and number of n-grams
#: here, then all n-grams and, once known, how many sets hold each.
PARCEL = "part int, keys binary, sizes binary, counts binary, grams binary, holders binary"


def parcel(part: int, keys, sizes, counts, grams, holders=b"") -> dict:
    arrays = {"keys": keys, "sizes": sizes, "counts": counts, "grams": grams, "holders": holders}
    return {"part": part} | {k: v if isinstance(v, bytes) else v.tobytes() for k, v in arrays.items()}


def parcels(rows: list[dict]) -> pa.Table:
    binary = ["keys", "sizes", "counts", "grams", "holders"]
    return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in binary]]))


def unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    kinds = {"keys": np.int64, "sizes": np.uint32, "counts": np.uint32, "grams": np.uint64, "holders": np.uint8}
    return tuple(np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in kinds.items())


def by_part(parts: np.ndarray, owner: np.ndarray, n_parts: int):
    """Order of n-grams by part (stable), and for each part that has any: its
    number, which n-grams of that order, of which sets, and how many of each.
    ``owner`` ascends."""
    order = np.argsort(parts.astype(np.uint16 if n_parts < 1 << 16 else np.uint32), kind="stable")
    parts, owner = parts[order], owner[order]
    runs = np.flatnonzero(np.concatenate((np.ones(min(1, len(parts)), bool), (parts[1:] != parts[:-1]) | (owner[1:] != owner[:-1]))))
    ends = np.append(runs, len(parts))
    found, first = np.unique(parts[runs], return_index=True)
    bounds = np.append(first, len(runs)).tolist()
    pieces = [
        (int(p), slice(ends[a], ends[b]), owner[runs[a:b]], np.diff(ends[a : b + 1]).astype(np.uint32))
        for p, a, b in zip(found, bounds[:-1], bounds[1:])
    ]
    return order, pieces


def shared_sets(docs: DataFrame, n: int, similar: int, text_col: str, n_parts: int) -> DataFrame:
    """Distinct sets of which enough occurs in other sets too: ``set_key``,
    ``size``, ``grams`` (the shared n-grams, rarest first) and ``probe``, how
    many of the first ones any similar set must meet.  The order of n-grams is
    cut into ``n_parts`` fragments."""

    def cut(batches):
        keys, sets, held, seen = [], [], 0, set()

        def handed_on():
            grams = np.concatenate(sets)
            sizes = np.array([len(s) for s in sets], np.uint32)
            sets.clear()
            owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
            part = ((grams >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.uint32)
            order, pieces = by_part(part, owner, n_parts)
            grams, all_keys = grams[order], np.array(keys, np.int64)
            for first in range(0, len(pieces), HANDED_ON):
                together = pieces[first : first + HANDED_ON]
                rows = [parcel(p, all_keys[here], sizes[here], counts, grams[mine]) for p, mine, here, counts in together]
                yield from parcels(rows).to_batches()

        for batch in batches:
            for part in slices(batch.column(0)):
                for own in ngram_sets(part, n):
                    if len(own) and (key := set_key(own)) not in seen:
                        seen.add(key)
                        keys.append(key)
                        sets.append(own)
                        held += len(own)
                if held >= GATHERED:
                    yield from handed_on()
                    keys, sets, held = [], [], 0
                    if len(seen) > 1_000_000:
                        seen.clear()
        if sets:
            yield from handed_on()

    def count_holders(table: pa.Table) -> pa.Table:
        keys, sizes, counts, grams, _ = unpacked(table)
        # A set may have been sent more than once.
        _, first = np.unique(keys, return_index=True)
        own = np.zeros(len(keys), bool)
        own[first] = True
        grams, keys, sizes, counts = grams[np.repeat(own, counts)], keys[own], sizes[own], counts[own]
        order = np.argsort(grams)
        ordered = grams[order]
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        holders = np.diff(np.append(starts, len(ordered)))
        of_gram = np.empty(len(grams), np.uint8)
        of_gram[order] = np.repeat(np.minimum(holders, 255).astype(np.uint8), holders)
        owner, shared = np.repeat(np.arange(len(keys)), counts), of_gram > 1
        grams, of_gram, owner = grams[shared], of_gram[shared], owner[shared]
        target = keys.view(np.uint64) % np.uint64(n_parts)
        order, pieces = by_part(target[owner].astype(np.int64), owner, n_parts)
        grams, of_gram = grams[order], of_gram[order]
        return parcels([parcel(p, keys[here], sizes[here], counts, grams[mine], of_gram[mine]) for p, mine, here, counts in pieces])

    def assemble(table: pa.Table) -> pa.Table:
        keys, sizes, counts, grams, holders = unpacked(table)
        distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
        sizes, owner = sizes[first].astype(np.int64), np.repeat(at, counts)
        total = np.bincount(owner, minlength=len(distinct))
        # Similar sets overlap in this share of either at least.
        probe = sizes - -(-similar * sizes // 100) + 1 - (sizes - total)
        kept = (100 * total >= similar * sizes) & (probe > 0)
        mine = kept[owner]
        grams, holders, owner = grams[mine], holders[mine], owner[mine]
        order = np.lexsort((grams, holders, owner))
        offsets = np.concatenate(([0], np.cumsum(total[kept]))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams[order].view(np.int64)))
        return pa.table({"set_key": distinct[kept], "size": sizes[kept], "grams": lists, "probe": probe[kept]})

    def fragments(rows: DataFrame):
        return rows.repartition(n_parts, "part").groupBy("part")

    counted = fragments(docs.select(text_col).mapInArrow(cut, PARCEL)).applyInArrow(count_holders, PARCEL)
    return fragments(counted).applyInArrow(assemble, "set_key bigint, size bigint, grams array<bigint>, probe bigint")


def fragment_count(keyed: DataFrame) -> int:
    """Fragments for the sets of ``keyed``: the more n-grams, the more, so that
    none outgrows the memory of a task."""
    total = keyed.agg(F.sum("n_shingles")).first()[0] or 0
    return max(int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // FRAGMENT_GRAMS))


def overlaps(grams: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """How many n-grams each pair of sets shares: the partial overlaps of
    each fragment of the order, added up."""
    distinct, column, holders = np.unique(grams, return_inverse=True, return_counts=True)
    total = np.zeros((n_sets, n_sets), np.float32)
    common = holders > 1
    number = np.cumsum(common) - 1
    inside = common[column]
    column, owner = number[column[inside]], owner[inside]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(common.sum()), FRAGMENT_COLUMNS):
        a, b = np.searchsorted(column, [first, first + FRAGMENT_COLUMNS])
        fragment = np.zeros((n_sets, FRAGMENT_COLUMNS), np.float32)
        fragment[owner[a:b], column[a:b] - first] = 1
        total += fragment @ fragment.T
    return total


def holding_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a spanning forest of a symmetric link matrix."""
    links, open_ = [], np.ones(len(linked), bool)
    while open_.any():
        ends = [int(open_.argmax())]
        open_[ends[0]] = False
        while ends:
            at = ends.pop()
            found = np.flatnonzero(linked[at] & open_)
            open_[found] = False
            links += [(at, int(x)) for x in found]
            ends += found.tolist()
    return links


def similar_sets(sets: DataFrame, similar: int) -> DataFrame:
    """Links (two set keys) that connect all sets of ``sets`` which similar
    pairs connect."""
    probes = sets.select("set_key", F.explode(F.slice("grams", 1, F.col("probe").cast("int"))).alias("gram"))
    probes = stored(probes, "rarest-ngrams")
    first = probes.groupBy("gram").agg(F.min("set_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = probes.join(first, "gram").where("set_key != first").select("set_key", "first").distinct()
    groups = stored(connected_components(met), "ngram-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    # A large group is compared in blocks, each pair of blocks on its own.
    blocks = F.ceil(F.col("n") / GROUP_SETS).cast("int")
    placed = groups.join(sizes, "component").select(
        F.col("node").alias("set_key"), "component", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own")
    )
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    placed = placed.withColumn("other", F.explode(others))
    placed = placed.select("set_key", "component", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))

    def compare(table: pa.Table) -> pa.Table:
        keys, sizes = table["set_key"].to_numpy(), table["size"].to_numpy()
        grams = table["grams"].combine_chunks()
        owner = np.repeat(np.arange(len(keys)), np.diff(grams.offsets.to_numpy()))
        both = overlaps(grams.flatten().to_numpy(), owner, len(keys))
        linked = 100 * both >= similar * (sizes[:, None] + sizes[None, :] - both.astype(np.float64))
        links = np.array(holding_links(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})

    members = sets.select("set_key", "size", "grams").join(placed, "set_key")
    return members.groupBy("component", "left", "right").applyInArrow(compare, "a bigint, b bigint")


def near_copy_groups(
    docs: DataFrame, n: int = WORDS, similar: int = SIMILAR, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest id that links lead to.  Two documents link when their sets of
    word n-grams have a Jaccard similarity of ``similar`` percent or more.

    Null texts and texts without words have an empty set and link with
    nothing.  Texts with the same set (also repeated rows) link.  Sets are
    compared by 64-bit hashes of their n-grams."""
    keyed = stored(set_keys(docs, n, id_col, text_col), "ngram-set-keys")
    sets = stored(shared_sets(docs, n, similar, text_col, fragment_count(keyed)), "shared-ngram-sets")
    joined = stored(connected_components(similar_sets(sets, similar)), "similar-sets")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    grouped = keyed.join(lookup_side(joined), F.col("set_key") == F.col("node"), "left")
    grouped = grouped.select("doc_id", "n_shingles", group.alias("group"))
    lowest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n"))
    lowest = stored(lowest.where("n > 1").select("group", "lowest"), "near-copies")
    return grouped.join(lookup_side(lowest), "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )
