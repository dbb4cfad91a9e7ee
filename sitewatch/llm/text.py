"""Words of Arrow text columns as numpy arrays.

Texts are handled in slices of a few megabytes, so the memory of a task does
not depend on the size of the Arrow batch it receives.  Only one text longer
than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: The white space that separates words: blank, tab, line feed to carriage return.
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = (_BYTES < 0x80) & ~np.array([chr(b).isalnum() and b < 0x80 for b in _BYTES])
#: A-Z to a-z, all else unchanged.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    first: int  # row of the batch with which the slice starts
    data: np.ndarray  # the bytes of its texts
    bounds: np.ndarray  # where each text starts; one more entry than texts


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # text within the slice


def slices(texts: pa.Array, limit: int = SLICE_BYTES, lower: bool = True) -> Iterator[Slice]:
    """Slices of about ``limit`` bytes, with A-Z as a-z unless told otherwise;
    a null counts as an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(texts))
        own = data[offsets[first] : offsets[last]]
        yield Slice(first, LOWER[own] if lower else own, offsets[first : last + 1] - offsets[first])
        first = last


def words(part: Slice, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Where the words of a slice lie; no word crosses from text to text."""
    n = len(part.data)
    inside = ~separators[part.data]
    cut = np.zeros(n + 1, bool)
    cut[part.bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:n]
    ends[:-1] &= ~inside[1:] | cut[1:n]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(part.bounds, start, side="right") - 1)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(part: Slice, at: Words) -> np.ndarray:
    """A 64-bit hash of each word, from differences of one running sum."""
    n = len(part.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[part.data] * powers(_STEP, n), out=total[1:])
    return mixed((total[at.end] - total[at.start]) * powers(_BACK, n + 1)[at.start])
