"""Packing documents into fixed-length sequences as a cutting-stock problem.

Documents are tokenized and cut into full sequences and a rest.  Only the
histogram of piece lengths, whose size is fixed, goes into a linear program
over patterns (which lengths share a sequence).  A knapsack over the dual
prices finds the next pattern worth adding until none is.  The rounded patterns
are then handed out to pieces by their rank within their length class, so each
piece finds its sequence by arithmetic.
"""

from __future__ import annotations

import zlib
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from sitewatch.llm.tables import stored
from sitewatch.llm.text import Slice, slices
from sitewatch.operators.sequence import sequence_within

_BYTES = np.arange(256)
#: Byte-level vocabularies of this kind never join a blank or line feed to what
#: precedes it when a word follows, so a text may be cut there.
CUT_BEFORE = (_BYTES == 0x20) | (_BYTES == 0x0A)
#: First bytes of such words: not of controls, of white space beyond ASCII, or
#: of special tokens like ``<|endoftext|>``.
CUT_WITHIN = (_BYTES > 0x20) & (_BYTES != 0x7F) & ~np.isin(_BYTES, [0x3C, 0xC2, 0xE1, 0xE2, 0xE3])
#: Nor do they join a letter to the mark that ends a word.
LETTER = (_BYTES < 0x80) & np.array([chr(b).isalpha() for b in _BYTES])
MARK = np.isin(_BYTES, list(b".,;:!?"))
#: Encoded chunks that a worker remembers before it forgets those not met
#: lately, and the longest of them in bytes.
REMEMBERED, LONGEST = 150_000, 64
#: Bytes of text encoded at once; the more, the fewer chunks are looked up again.
ENCODED_BYTES = 1 << 22
#: Lengths that differ by less than this share a class of the linear program.
CLASS_TOKENS = 8
#: Pieces this much shorter than a sequence go in bundles of as many equal ones as
#: a class has tokens, so that none is rounded up.
SHORT_SHARE = 32
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


class TextEncoder:
    """Token ids of whole texts.  They are cut into chunks, mostly words, which
    repeat far more often than texts, so each is encoded once."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encoded(self, chunk: bytes) -> bytes:
        """Ids (32 bits each) of a chunk that was not met lately."""
        ids = self.older.get(chunk)
        if ids is None:
            ids = array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()
        if len(chunk) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[chunk] = ids
        return ids

    def __call__(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and where those of each start."""
        n = len(part.data)
        cut = np.zeros(n + 1, bool)
        before, after = part.data[:-1], part.data[1:]
        cut[: n - 1] = CUT_BEFORE[before] & CUT_WITHIN[after]
        cut[1:n] |= LETTER[before] & MARK[after]
        cut[part.bounds] = True
        cuts = np.flatnonzero(cut)
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(part.data)]
        ).dictionary_encode()
        known = [self.known.get(c) or self.encoded(c) for c in chunks.dictionary.to_pylist()]
        pool, chunk = np.frombuffer(b"".join(known), np.uint32), chunks.indices.to_numpy()
        length = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(length) - length
        upto = np.concatenate(([0], np.cumsum(length[chunk])))
        ids = pool[np.repeat(starts[chunk] - upto[:-1], length[chunk]) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(cuts, part.bounds)]


@cache
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The encoder that a worker keeps from task to task."""
    return TextEncoder(tokenizer_path)


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token pieces of every document: full sequences and a rest.  A null
    or empty text is the end token alone."""

    def cut(batches):
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch.column(1), ENCODED_BYTES, lower=False):
                ids, bounds = encode(part)
                rows = []
                for i, doc_id in enumerate(batch.column(0).slice(part.first, len(bounds) - 1).to_pylist()):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], end_id).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start : start + capacity]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(own)))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(cut, PIECE_SCHEMA)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price that fits, by dynamic
    programming over the capacity.  ``sizes`` ascend."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fit = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if fit:
            totals = best[room - sizes[:fit]] + prices[:fit]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], choice[room] = totals[top], top
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return best[capacity], counts


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size to count) and how often each is used, so that all pieces
    of ``demand`` (size to number) are placed in few bins of ``capacity``."""
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], float)
    # Start with patterns of one size each; every basis since then is feasible.
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / (capacity // sizes))
    used = inverse @ wanted
    for _ in range(40 * len(sizes)):
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, prices, capacity)
        if value <= 1 + 1e-7:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[:, out] = pattern
        used = np.maximum(inverse @ wanted, 0)
    whole = np.floor(used + 1e-6).astype(np.int64)
    # Rounding down never places more pieces than there are, but for the slack.
    while (short := (patterns @ whole > wanted)).any():
        whole[np.flatnonzero((patterns[short] > 0).any(axis=0) & (whole > 0))[0]] -= 1
    left = (wanted - patterns @ whole).astype(np.int64)
    result = [({int(sizes[i]): int(p[i]) for i in np.flatnonzero(p)}, int(n)) for p, n in zip(patterns.T, whole) if n]
    bins: list[tuple[int, dict[int, int]]] = []  # what rounding left over: largest first into the first bin with room
    for i in range(len(sizes) - 1, -1, -1):
        size, n = int(sizes[i]), int(left[i])
        for k, (room, items) in enumerate(bins):
            if n and room >= size:
                items[size] = put = min(n, room // size)
                bins[k], n = (room - put * size, items), n - put
        while n:
            put = min(n, capacity // size)
            bins.append((capacity - put * size, {size: put}))
            n -= put
    return result + [(items, 1) for _, items in bins]


def length_items(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """What the linear program places, given the number of pieces by length:
    (length, first and last rank, pieces an item, units, place of the first
    item among those of its units)."""
    items, placed = [], {}
    for length, n in sorted(lengths.items()):
        bundled = n - n % CLASS_TOKENS if length * SHORT_SHARE <= capacity else 0
        for first, last, each in ((0, bundled, CLASS_TOKENS), (bundled, n, 1)):
            units = -(-length * each // CLASS_TOKENS)
            if last > first:
                items.append((length, first, last, each, units, placed.get(units, 0)))
                placed[units] = placed.get(units, 0) + (last - first) // each
    return items


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, and its place: ``sequence_id`` and ``offset``.

    Repeated rows are packed each on their own.  An empty table gives no
    pieces."""
    pieces = stored(cut_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col), "token-pieces")
    items = length_items({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    demand: dict[int, int] = {}
    for _, first, last, each, units, _ in items:
        demand[units] = demand.get(units, 0) + (last - first) // each
    places, taken, base = [], dict.fromkeys(demand, 0), 0
    for pattern, times in cutting_patterns(demand, capacity // CLASS_TOKENS):
        for size, each in pattern.items():
            places.append((size, taken[size], taken[size] + each * times, each, base))
            taken[size] += each * times
        base += times
    # A few rows per length.
    items_schema = "length bigint, first_rank bigint, last_rank bigint, per_item bigint, units int, item bigint"
    items = F.broadcast(docs.sparkSession.createDataFrame(items, items_schema))
    schema = "units int, first bigint, last bigint, each bigint, base bigint"
    places = F.broadcast(docs.sparkSession.createDataFrame(places, schema))
    ranked = sequence_within(pieces, "length", [F.col("doc_id"), F.col("start")], "rank")
    rank = F.col("rank") - 1
    ranked = ranked.join(items, "length").where((rank >= F.col("first_rank")) & (rank < F.col("last_rank")))
    item = F.col("item") + F.floor((rank - F.col("first_rank")) / F.col("per_item"))
    placed = ranked.withColumn("item", item).join(places, "units")
    placed = placed.where((F.col("item") >= F.col("first")) & (F.col("item") < F.col("last")))
    sequence = F.col("base") + F.floor((F.col("item") - F.col("first")) / F.col("each"))
    earlier = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence.cast("bigint")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("bigint").alias("offset"),
    )
