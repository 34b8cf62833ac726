"""Vectorised 64-bit hashes of words and word n-grams over Arrow string columns.

Words are runs of bytes other than ASCII white space; A-Z are lower-cased
first. Texts are hashed in slices of about `SLICE_BYTES`, so memory stays
level whatever a batch holds; a longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD6E8FEB86659FD93
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_FOLDED = np.arange(256, dtype=np.uint64) + np.uint64(1)
_FOLDED[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int, base: int) -> np.ndarray:
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, row offsets into them); a null text is empty.

    Memory of earlier batches goes back to the system at the end: Python workers
    wait for their next task, several to an executor, and would keep it.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    del column, offsets, raw, data
    pa.default_memory_pool().release_unused()


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the row that each word belongs to."""
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = ~_IS_SPACE[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(raw)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    lengths = np.add.reduceat(inside[starts[0] :].astype(np.int64), starts - starts[0])
    powers = _powers(int(lengths.max()), _WORD_BASE)
    terms = np.where(inside[starts[0] :], _FOLDED[raw[starts[0] :]], np.uint64(0))
    terms *= powers[np.minimum(place, len(powers) - 1)]
    hashes = mix(np.add.reduceat(terms, starts - starts[0]) + lengths.astype(np.uint64) * _STEP)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row's `width`-word shingles, ascending within a row, and their rows.

    A row with fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    words, rows = word_hashes(raw, offsets)
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    heads = np.arange(len(words))
    full = heads + width <= (first + counts)[rows] if len(words) else np.empty(0, bool)
    heads = heads[full]
    sums = np.zeros(len(heads), np.uint64)
    factors = _powers(width + 1, int(_STEP))
    for k in range(width):
        sums += words[heads + k] * factors[k + 1]
    short = np.flatnonzero((counts > 0) & (counts < width))
    short_sums = np.array(
        [(words[first[r] : first[r] + counts[r]] * factors[1 : counts[r] + 1]).sum() + np.uint64(counts[r]) for r in short],
        dtype=np.uint64,
    )
    hashes = mix(np.concatenate([sums, short_sums]))
    owner = np.concatenate([rows[heads], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]
