"""Language-model scores by online logistic mixing of context bit predictors.

A text is read as bytes (lower case, one blank between words, one end mark).
For every bit of a byte each context length predicts from how often 0 and 1
followed in the training texts.  The predictions are mixed in the logistic
domain with weights that a gate selects by how well the contexts are known,
and a last table adapts the mixed probability to what was observed.

Contexts are sorted from the nearest byte to the farthest, so that those which
agree in their nearest bytes are neighbours.  A slice of that order holds all
that its contexts need at every length, but for the few contexts that reach
beyond it; their counts are summed apart.  Every distinct context of the texts
is scored once, in its slice, and the scores go back to the texts.  Slices grow
in number with the texts, not in size, and no count is left out.  Mixing weights
are learned online over all distinct contexts, each judged as if its own
occurrence had not been counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.exact_dedup import merge_runs
from sitewatch.llm.tables import stored
from sitewatch.llm.text import WHITE_SPACE, Slice, slices, word_hashes, words

WITHIN_WORD = 6  # the bytes since the last blank, seven at most
ORDERS = (1, 2, 3, 4, 5, WITHIN_WORD, 7)  # context lengths in bytes, but for this one
ACROSS = 5  # a context reaches this far, and beyond it only to the start of its word
END = 0x0A  # never within a text, where white space is a blank
#: Bytes of text in a chunk, and for which there is one slice of the contexts.
CHUNK_TEXT, SLICE_TEXT, LEAST_SLICES = 1 << 22, 1 << 24, 16
#: How hard a chunk's texts are compressed; they are written twice.
TEXT_LEVEL = 5
#: Bytes of text from which the slices' bounds are estimated, at least.
SAMPLED_TEXT = 1 << 26
#: Word counts kept in memory by every task; rarer words are joined.
HEAD_WORDS = 500_000
#: Slots by which a chunk's codes are found again.
SLOT_BITS = 22
PRIOR = 0.05
GATES, STEPS = 128, 33
BATCH = 1 << 14
#: Tasks that learn weights; each sends 76 KB to the driver.
LEARNERS = 1024
FADING = 0.9
PIECE_SCHEMA = "chunk bigint, part int, keys binary, counts binary"
TEXTS, WORDS = -1, -2  # instead of a slice: a chunk's texts, and its word counts
END_WORD = np.uint64(0x5E4D)  # hash value that stands for the end of a text
BYTE = np.uint64(255)
_NODE = np.uint64(0x9E3779B97F4A7C15)


class Known(NamedTuple):
    codes: np.ndarray  # sorted distinct contexts of one length, each with a byte that followed
    upto: np.ndarray  # how often those before each one occurred, and all


class Mixing(NamedTuple):
    weights: np.ndarray  # per gate: one weight per order
    refined: np.ndarray  # per gate and step of the mixed value: probability of 1


class Cuts(NamedTuple):
    bounds: np.ndarray  # the first code of every slice but the first
    shared: dict[int, tuple[np.ndarray, np.ndarray]]  # per order: codes whose context lies in several slices, counts


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs; sorts ``values`` in
    place, which spares a copy."""
    values.sort()
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def byte_stream(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to predict, each as the low byte of a number whose high bytes
    are its context, the nearest first, and the text of each."""
    n, pad = len(part.bounds) - 1, max(ORDERS)
    keep = ~WHITE_SPACE[part.data]
    before = np.concatenate(([0], np.cumsum(keep)))
    # A blank counts where it ends a stretch and a word came before and follows.
    starts = np.zeros(len(keep) + 1, bool)
    starts[part.bounds] = True
    last = np.flatnonzero(~keep[:-1] & keep[1:] & ~starts[1:-1])
    text = np.searchsorted(part.bounds, last, side="right") - 1
    last = last[before[last] > before[part.bounds[text]]]
    data = part.data.copy()
    data[last] = 0x20
    keep[last] = True
    lengths = np.diff(np.concatenate(([0], np.cumsum(keep)))[part.bounds])
    # Every text starts after end marks and ends with one.
    first = np.arange(n) * (pad + 1) + np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
    wanted = np.ones(len(last) + int(before[-1]) + n * (pad + 1), bool)
    wanted[(first[:, None] + np.arange(pad)).ravel()] = False
    inner = wanted.copy()
    inner[first + pad + lengths] = False
    stream = np.full(len(wanted) + pad, END, np.uint8)  # with end marks before the first text's
    stream[pad:][inner] = data[keep]
    # The eight bytes up to each one, read as a number.
    codes = np.ndarray(len(wanted), ">u8", stream, strides=(1,)).astype(np.uint64)
    gap = (stream == 0x20) | (stream == END)
    near = np.zeros(len(wanted), bool)
    for k in range(1, pad):
        near |= gap[pad - k : len(gap) - k]
        if k >= ACROSS:
            codes &= np.where(near, np.uint64((1 << 8 * (k + 1)) - 1), ~np.uint64(0))
    turned = codes[wanted].byteswap()
    return (turned << np.uint64(8)) | (turned >> np.uint64(56)), np.repeat(np.arange(n, dtype=np.int32), lengths + 1)


def nearest(n: int) -> np.uint64:
    """Mask of the byte to predict and the ``n`` nearest bytes before it."""
    return np.uint64(((1 << 64) - (1 << 64 - 8 * n)) | 255)


def reduced(codes: np.ndarray, order: int) -> np.ndarray:
    """Codes that keep only what the context of an order reaches."""
    if order != WITHIN_WORD:
        return codes & nearest(order)
    kept = np.full(len(codes), nearest(max(ORDERS)), np.uint64)
    for k in range(max(ORDERS), 0, -1):
        byte = (codes >> np.uint64(64 - 8 * k)) & BYTE
        kept[(byte == 0x20) | (byte == END)] = nearest(k)
    return codes & kept


def edges(bounds: np.ndarray, part: int, order: int) -> np.ndarray:
    """The contexts of an order that may reach beyond a slice."""
    return reduced(bounds[max(part - 1, 0) : part + 1], order) & ~BYTE


def known_contexts(codes: np.ndarray, counts: np.ndarray, part: int, cuts: Cuts) -> list[Known]:
    """Per order what is known of the contexts of a slice, given its sorted
    distinct codes and their counts."""
    found = []
    for order in ORDERS:
        own, n = codes, counts  # the longest contexts are the codes themselves
        if order != max(ORDERS):
            own, n = merge_runs(reduced(codes, order), counts)
            ends, (shared, total) = edges(cuts.bounds, part, order), cuts.shared[order]
            inner, mine = ~np.isin(own & ~BYTE, ends), np.isin(shared & ~BYTE, ends)
            own, n = merge_runs(np.append(own[inner], shared[mine]), np.append(n[inner], total[mine]))
        upto = np.append(0, np.cumsum(n))
        found.append(Known(own, upto.astype(np.int32) if upto[-1] < 1 << 31 else upto))
    return found


def predictions(known: list[Known], codes: np.ndarray, left_out: bool = False):
    """For each of the eight bits: the bit, the contexts' predictions in the
    logistic domain, and the gate.  ``left_out`` ignores one own occurrence."""
    before = lambda k, at: k.upto[np.searchsorted(k.codes, at)]
    starts = [reduced(codes, order) & ~BYTE for order in ORDERS]
    low = [before(k, s) for k, s in zip(known, starts)]
    high = [before(k, s + np.uint64(256)) for k, s in zip(known, starts)]
    byte = codes & BYTE
    for shift in range(7, -1, -1):
        one = (byte >> np.uint64(shift)) & np.uint64(1) == 1
        first_one = ((byte >> np.uint64(shift)) | np.uint64(1)) << np.uint64(shift)
        inputs, seen = np.empty((len(codes), len(ORDERS)), np.float32), []
        for i, k in enumerate(known):
            middle = before(k, starts[i] | first_one)
            zeros, ones = middle - low[i], high[i] - middle
            low[i], high[i] = np.where(one, middle, low[i]), np.where(one, high[i], middle)
            if left_out:
                zeros, ones = zeros - ~one, ones - one
            inputs[:, i] = np.log((ones + PRIOR) / (zeros + PRIOR))
            seen.append(zeros + ones)
        gate = (np.digitize(seen[-1], [1, 2, 5]) * 4 + np.digitize(seen[-2], [1, 4, 32])) * 8 + shift
        yield one.astype(np.int64), inputs, gate


def step_of(value: np.ndarray) -> np.ndarray:
    return np.clip(np.round(value * 2) + STEPS // 2, 0, STEPS - 1).astype(np.int64)


def learn_mixing(known: list[Known], codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights per gate, how much evidence each gate had, and per gate and
    step how often 0 and 1 were observed.  Each batch moves the weights by an
    online Newton step, so their scale needs no tuning."""
    n = len(ORDERS)
    weights, mass, curve = np.full((GATES, n), 1 / n), np.zeros(GATES), np.tile(np.eye(n) * 4, (GATES, 1, 1))
    observed = np.zeros((GATES * STEPS, 2))
    order = np.random.default_rng(3).permutation(len(codes))
    for first in range(0, len(order), BATCH):
        chosen = np.sort(order[first : first + BATCH])
        amount = counts[chosen].astype(float)
        for bit, inputs, gate in predictions(known, codes[chosen], left_out=True):
            value = (inputs * weights[gate]).sum(axis=1)
            one = 1 / (1 + np.exp(-np.clip(value, -20, 20)))
            mass += np.bincount(gate, weights=amount, minlength=GATES)
            observed += np.bincount(
                (gate * STEPS + step_of(value)) * 2 + bit, weights=amount, minlength=2 * len(observed)
            ).reshape(-1, 2)
            for g in np.unique(gate):
                mine = gate == g
                x, a, p = inputs[mine].astype(float), amount[mine], one[mine]
                curve[g] = FADING * curve[g] + (x * (a * np.maximum(p * (1 - p), 1e-3))[:, None]).T @ x
                weights[g] += np.linalg.solve(curve[g], x.T @ (a * (bit[mine] - p)))
    return weights, mass, observed


def code_scores(model: Mixing, known: list[Known], codes: np.ndarray) -> np.ndarray:
    """log10 of the probability of each code's low byte after its context."""
    score = np.zeros(len(codes))
    for first in range(0, len(codes), 1 << 16):
        part = slice(first, first + (1 << 16))
        for bit, inputs, gate in predictions(known, codes[part]):
            value = np.clip((inputs * model.weights[gate]).sum(axis=1), -16, 16)
            one = (1 / (1 + np.exp(-value)) + model.refined[gate, step_of(value)]) / 2
            score[part] += np.log10(np.where(bit == 1, one, 1 - one))
    return score


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all first bytes, all second ones and so
    on, as those of neighbours are alike."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def piece(chunk: int, part: int, keys: bytes, counts: bytes = b"") -> pa.RecordBatch:
    types = {"chunk": pa.int64(), "part": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((chunk, part, keys, counts), types.values())], list(types))


def slice_bounds(texts: DataFrame, volume: int) -> np.ndarray:
    """Codes that cut the contexts of the texts into slices of like size."""
    n_slices = max(LEAST_SLICES, -(-volume // SLICE_TEXT))

    def some(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(counted(byte_stream(part)[0])[0][::64].view(np.int64))], ["code"])

    share = max(SAMPLED_TEXT, n_slices << 18) / max(volume, 1)
    sampled = texts.select("text") if share >= 1 else texts.select("text").sample(share, seed=5)
    codes = np.sort(sampled.mapInArrow(some, "code bigint").toArrow()["code"].to_numpy().view(np.uint64))
    at = np.arange(1, n_slices) * len(codes) // n_slices
    return np.unique(codes[at] & ~BYTE) if len(codes) else codes


def cut_texts(texts: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Chunks of texts: the texts themselves, and by slice their distinct codes
    with how often each occurs in training texts; likewise for words."""

    def merged(runs):
        return merge_runs(*(np.concatenate(x) for x in zip(*runs)))

    def handed_on(chunk, rows, grams, hashes):
        table = pa.Table.from_batches(rows)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=TEXT_LEVEL))) as out:
            out.write_table(table)
        yield piece(chunk, TEXTS, sink.getvalue().to_pybytes())
        codes, counts = merged(grams)
        at = np.concatenate(([0], np.searchsorted(codes, bounds), [len(codes)]))
        for part in np.flatnonzero(np.diff(at)).tolist():
            own = slice(at[part], at[part + 1])
            yield piece(chunk, part, packed(codes[own]), packed(counts[own].astype(np.uint32)))
        keys, counts = merged(hashes)
        yield piece(chunk, WORDS, keys.tobytes(), counts.tobytes())

    def cut(batches):
        chunk, rows, grams, hashes, held = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            trained = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                n = len(part.bounds) - 1
                rows.append(batch.select([0, 1]).slice(part.first, n))
                mine = trained[part.first : part.first + n]
                codes, row = byte_stream(part)
                used = mine[row]
                (seen, n_seen), (other, _) = counted(codes[used]), counted(codes[~used])
                grams.append(merge_runs(np.append(seen, other), np.append(n_seen, np.zeros(len(other), np.int64))))
                at = words(part)
                found = np.append(word_hashes(part, at)[mine[at.row]], np.full(mine.sum(), END_WORD))
                hashes.append(counted(found))
                held += len(part.data) + n
                if len(grams) >= 8:
                    grams, hashes = [merged(grams)], [merged(hashes)]
                if held >= CHUNK_TEXT:
                    yield from handed_on(chunk, rows, grams, hashes)
                    chunk, rows, grams, hashes, held = chunk + 1, [], [], [], 0
        if rows:
            yield from handed_on(chunk, rows, grams, hashes)

    return texts.select("doc_id", "text", "trained").mapInArrow(cut, PIECE_SCHEMA)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The packed numbers of all rows, unpacked one row at a time."""
    ends = np.cumsum([int.from_bytes(row.as_py()[:8], "little") // np.dtype(kind).itemsize for row in column])
    values = np.empty(ends[-1], kind)
    for row, end in zip(column, ends.tolist()):
        own = unpacked(row.as_py(), kind)
        values[end - len(own) : end] = own
    return values


def slice_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All distinct codes of a slice and their counts."""
    codes = joined(table["keys"], np.uint64)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    counts = joined(table["counts"], np.uint32)[order]
    del order
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(counts, first, dtype=np.int64)


def fit_mixing(pieces: DataFrame, bounds: np.ndarray) -> tuple[Mixing, Cuts]:
    """Mixing weights and refinement from the pieces of :func:`cut_texts`, and
    the counts of contexts that lie in several slices."""
    spark = pieces.sparkSession

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        codes, counts = slice_counts(table)
        codes, counts = codes[counts > 0], counts[counts > 0]
        rows = [(max(ORDERS), packed(codes), packed(counts))]
        for order in ORDERS[:-1]:
            own = reduced(codes, order)
            at_edge = np.isin(own & ~BYTE, edges(bounds, part, order))
            rows.append((order, *map(packed, merge_runs(own[at_edge], counts[at_edge]))))
        orders, keys, n = zip(*rows)
        return pa.table({"part": pa.array([part] * len(rows), pa.int32()), "kind": pa.array(orders, pa.int32()), "keys": keys, "counts": n})

    counts = stored(pieces.where("part >= 0").groupBy("part").applyInArrow(merge, "part int, kind int, keys binary, counts binary"), "context-counts")
    runs = {order: [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for order in ORDERS[:-1]}
    for row in counts.where(F.col("kind") != max(ORDERS)).toLocalIterator():
        runs[row["kind"]].append((unpacked(row["keys"], np.uint64), unpacked(row["counts"], np.int64)))
    cuts = Cuts(bounds, {order: merge_runs(*(np.concatenate(x) for x in zip(*own))) for order, own in runs.items()})
    sent = spark.sparkContext.broadcast(cuts)

    def learn(batches):
        total = [np.zeros((GATES, len(ORDERS))), np.zeros(GATES), np.zeros((GATES * STEPS, 2))]
        for batch in batches:
            for part, keys, seen in zip(*(c.to_pylist() for c in batch.columns)):
                keys, seen = unpacked(keys, np.uint64), unpacked(seen, np.int64)
                weights, mass, observed = learn_mixing(known_contexts(keys, seen, part, sent.value), keys, seen)
                total = [a + b for a, b in zip(total, (weights * mass[:, None], mass, observed))]
        yield pa.RecordBatch.from_pydict({n: [x.tobytes()] for n, x in zip(("weights", "mass", "observed"), total)})

    longest = counts.where(F.col("kind") == max(ORDERS)).select("part", "keys", "counts").repartition(min(len(bounds) + 1, LEARNERS))
    rows = longest.mapInArrow(learn, "weights binary, mass binary, observed binary").collect()
    mass = np.full(GATES, 1e-9)
    weights = np.full((GATES, len(ORDERS)), 1e-9 / len(ORDERS))
    center = 1 / (1 + np.exp(-(np.arange(STEPS) - STEPS // 2) / 2))
    observed = np.tile(np.column_stack([1 - center, center]) * 2, (GATES, 1))
    for row in rows:
        mass += np.frombuffer(row["mass"])
        weights += np.frombuffer(row["weights"]).reshape(weights.shape)
        observed += np.frombuffer(row["observed"]).reshape(observed.shape)
    refined = (observed[:, 1] / observed.sum(axis=1)).reshape(GATES, STEPS)
    sent.destroy()
    return Mixing(weights / mass[:, None], np.clip(refined, 1e-5, 1 - 1e-5)), cuts


def piece_scores(pieces: DataFrame, model: Mixing, cuts: Cuts) -> DataFrame:
    """The scores of each chunk's codes by slice, in the order of the codes."""
    sent = pieces.sparkSession.sparkContext.broadcast((model, cuts))

    def score(table: pa.Table) -> pa.Table:
        (model, cuts), part = sent.value, table["part"][0].as_py()
        codes, counts = slice_counts(table)
        known = known_contexts(codes[counts > 0], counts[counts > 0], part, cuts)
        del counts
        scores = code_scores(model, known, codes).astype(np.float32)
        del known
        found = [packed(scores[np.searchsorted(codes, unpacked(own.as_py(), np.uint64))]) for own in table["keys"]]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "keys": found, "counts": pa.array([b""] * len(found))})

    return pieces.where("part >= 0").groupBy("part").applyInArrow(score, PIECE_SCHEMA)


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text", head_words: int = HEAD_WORDS) -> DataFrame:
    """Scores of every text by a model of the texts where ``trained`` holds.

    ``n_bytes`` and ``score`` (log10 of the probability of the text) are those
    of the byte model; ``bits_per_byte`` follows from them.  For comparison
    ``base_score`` is that of single words with one added to each count, with
    ``n_tokens``, ``n_known`` and ``train_tokens``.  A null text is empty and
    consists of its end.  Without training texts every byte is a guess."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), trained.alias("trained"))
    bounds = slice_bounds(texts, int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0))
    pieces = stored(cut_texts(texts, bounds), "text-pieces")
    model, cuts = fit_mixing(pieces, bounds)

    def listed(batches):
        for batch in batches:
            for keys, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)), pa.array(np.frombuffer(seen, np.int64))], ["word", "n"])

    known = pieces.where(F.col("part") == WORDS).select("keys", "counts").mapInArrow(listed, "word bigint, n bigint")
    known = stored(known.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequency = sorted(known.groupBy("n").count().collect(), reverse=True)
    train_tokens, distinct = sum(r["n"] * r["count"] for r in frequency), sum(r["count"] for r in frequency)
    least, room = math.inf, head_words
    for r in frequency:
        room -= r["count"]
        if room < 0:
            break
        least = r["n"]
    head = known.where(F.col("n") >= F.lit(float(least))).toArrow()
    order = np.argsort(head["word"].to_numpy().view(np.uint64))
    words_of_head = head["word"].to_numpy().view(np.uint64)[order], head["n"].to_numpy()[order]
    sent = spark.sparkContext.broadcast(words_of_head)

    def score(table: pa.Table) -> pa.Table:
        """One chunk: its texts and the scores of its codes."""
        pa.default_memory_pool().release_unused()  # what the chunk before took
        by_part = sorted(zip(table["part"].to_pylist(), table["keys"].to_pylist()))
        batches = pa.ipc.open_stream(by_part[0][1]).read_all().to_batches()
        code_score = np.concatenate([unpacked(scores, np.float32) for _, scores in by_part[1:]])
        del by_part
        streams = [(batch, part, *byte_stream(part)) for batch in batches for part in slices(batch.column(1))]
        distinct, _ = counted(np.concatenate([counted(codes.copy())[0] for _, _, codes, _ in streams]))
        return pa.Table.from_batches(list(scored_rows(streams, distinct, code_score)))

    def scored_rows(streams, distinct, code_score) -> Iterator[pa.RecordBatch]:
        head, head_counts = sent.value
        slot = lambda codes: ((codes * _NODE) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        place_of = np.zeros(1 << SLOT_BITS, np.int32)  # of the last code in each slot; others are searched
        place_of[slot(distinct)] = np.arange(len(distinct))
        while streams:
            batch, part, codes, row = streams.pop(0)
            n = len(part.bounds) - 1
            at = place_of[slot(codes)]
            other = np.flatnonzero(distinct[at] != codes)
            at[other] = np.searchsorted(distinct, codes[other])
            scores = np.bincount(row, weights=code_score[at], minlength=n)
            at = words(part)
            found = np.append(word_hashes(part, at), np.full(n, END_WORD))
            owner = np.append(at.row, np.arange(n))
            place = np.minimum(np.searchsorted(head, found), max(len(head) - 1, 0))
            seen = head[place] == found if len(head) else np.zeros(len(found), bool)
            logs = np.log10(head_counts[place[seen]] + 1.0)
            rare = np.flatnonzero(~seen)
            rare = rare[np.argsort(owner[rare], kind="stable")]
            cuts = np.searchsorted(owner[rare], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(part.first, n),
                    pa.array(np.bincount(row, minlength=n)),
                    pa.array(scores),
                    pa.array(np.bincount(owner, minlength=n)),
                    pa.array(np.bincount(owner[seen], minlength=n)),
                    pa.array(np.bincount(owner[seen], weights=logs, minlength=n)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(found[rare].view(np.int64))),
                ],
                ["doc_id", "n_bytes", "score", "n_tokens", "n_known", "logs", "rare"],
            )

    schema = "doc_id bigint, n_bytes bigint, score double, n_tokens bigint, n_known bigint, logs double, rare array<bigint>"
    chunks = pieces.where(F.col("part") == TEXTS).union(piece_scores(pieces, model, cuts))
    scored = chunks.groupBy("chunk").applyInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # Words too rare for the head: an unknown one adds log10(0 + 1) = 0.
    rare = scored.select("row", F.explode("rare").alias("word")).join(known.where(F.col("n") < F.lit(float(least))), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    none = F.lit(0)
    logs = F.col("logs") + F.coalesce("more_logs", none)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
