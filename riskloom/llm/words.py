"""Words of many texts at once, as numpy arrays over Arrow string columns.

A word is a run of bytes other than space and \\x09-\\x0D, with A-Z lower-cased.  Word hashes come from
one running polynomial over the bytes of a block of texts, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_CASED = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=_U64) * _U64(2) + _U64(1)
_VALUES = _CASED.copy()
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; different numbers stay different."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, _U64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes, offsets); text i of the run is bytes[offsets[i]:offsets[i + 1]].  Null
    counts as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8) if len(column) else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a run of texts; if ``cased``, A-Z differ from a-z.

    Returns (hashes, lengths in bytes, first): the words of text i are first[i] to first[i + 1].
    """
    if not len(data):
        return np.zeros(0, _U64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    powers, inverses = _powers_to(len(data))
    space = SPACE[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    running = np.zeros(len(data) + 1, _U64)
    np.cumsum((_CASED if cased else _VALUES)[data] * powers[:len(data)], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * inverses[starts])
    return hashes, ends - starts, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The set of ``width``-word shingles of each text, as sorted distinct hashes.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    hashes, _, first = word_hashes(data, offsets)
    factors = mix(np.arange(1, width + 1, dtype=_U64)) | _U64(1)
    full = np.zeros(max(0, len(hashes) - width + 1), _U64)
    for k in range(width):
        full += hashes[k:k + len(full)] * factors[k]
    full = mix(full)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= width:
            yield np.unique(full[lo:hi - width + 1])
        elif hi > lo:
            yield mix(np.sum(hashes[lo:hi] * factors[:hi - lo], keepdims=True) + _U64(hi - lo))
        else:
            yield np.zeros(0, _U64)
