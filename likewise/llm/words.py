"""Words and shingles of whole Arrow text columns as 64-bit hashes, without Python loops.

A word is a run of bytes other than space and \\x09-\\x0D; A-Z count as a-z. The
UTF-8 buffer of a column is hashed in one go: a prefix sum of byte values times
powers of an odd base gives every word's polynomial hash from two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once: the working arrays take about 50 bytes per byte of text.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = _IS_LETTER[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257))
_VALUES[65:91] = _VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and its rows' n + 1 offsets. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _runs(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-last positions of the runs of wanted bytes; a run ends where its row ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = wanted[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    starts[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


class _Hasher:
    """Hashes of any stretches of one byte buffer."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _power_table(_BASE, len(data))[: len(data)], out=self.sums[1:])
        self.inverse = _power_table(_INVERSE, len(data))

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.inverse[first])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each row where its words start (n + 1 offsets)."""
    data, bounds = text_bytes(column)
    first, last = _runs(data, bounds, _IS_WORD)
    return _Hasher(data)(first, last), np.searchsorted(first, bounds)


def letter_terms(column: pa.Array, stems: tuple[int, ...] = (4, 5, 6)) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of letters and of their first 4, 5 and 6 bytes, and the row of each.

    Every byte of a non-ASCII character counts as a letter.
    """
    data, bounds = text_bytes(column)
    first, last = _runs(data, bounds, _IS_LETTER)
    hasher = _Hasher(data)
    rows = np.searchsorted(bounds, first, "right") - 1
    terms = [hasher(first, last)]
    terms += [hasher(first, np.minimum(first + n, last)) ^ np.uint64(n) for n in stems]
    return np.concatenate(terms), np.tile(rows, len(terms))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words, ascending, and the rows' n + 1 offsets.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    words, bounds = word_hashes(column)
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], n)
    stop = np.repeat(bounds[1:], n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    shingles = np.zeros(len(at), np.uint64)
    for j in range(size):
        shingles = mix(shingles + np.where(at + j < stop, padded[at + j], np.uint64(j + 1)))
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[offsets[:-1][n > 0]] = True
    return shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]
