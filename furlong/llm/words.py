"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240607)
#: A random number per byte; A-Z share those of a-z, so hashing also lower-cases.
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
#: Bytes between words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


#: Bytes hashed at a time; longer inputs go on block by block, so memory stays bounded.
_BLOCK = 1 << 16
_UP, _DOWN = powers(_BASE, _BLOCK), powers(_INVERSE, _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text begins (one more than texts)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def words(column: pa.Array, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words are runs of bytes other than those marked in `between`, with A-Z lower-cased.

    Returns each word's 64-bit hash, its first byte and the byte after it, and the index of
    each text's first word (one more than texts). Words never reach over two texts.
    """
    raw, at = text_bytes(column)
    inside = np.concatenate([[False], ~between[raw], [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = at[(at > 0) & (at < len(raw))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts], ends[cuts] = True, True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    hashes = np.zeros(len(start), np.uint64)
    done = 0
    while done < len(start):
        origin = start[done]
        last = max(done + 1, int(np.searchsorted(end, origin + _BLOCK - 1, "right")))
        if end[last - 1] - origin >= _BLOCK:  # one word longer than a block
            hashes[done] = _long_word(raw[origin:end[done]])
        else:
            s, e = start[done:last] - origin, end[done:last] - origin
            sums = np.zeros(int(e[-1]) + 1, np.uint64)
            np.cumsum(_BYTE[raw[origin:origin + e[-1]]] * _UP[:e[-1]], out=sums[1:])
            hashes[done:last] = (sums[e] - sums[s]) * _DOWN[s]
        done = last
    return mix(hashes), start, end, np.searchsorted(start, at)


def _long_word(raw: np.ndarray) -> int:
    total, scale = 0, 1
    for i in range(0, len(raw), _BLOCK):
        part = _BYTE[raw[i:i + _BLOCK]]
        total = (total + scale * int((part * _UP[:len(part)]).sum(dtype=np.uint64))) % 2**64
        scale = scale * pow(_BASE, len(part), 2**64) % 2**64
    return total


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of `width` words as sorted 64-bit hashes, and where each set begins.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    word, _, _, first = words(column)
    count = np.diff(first)
    size = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(size)])
    runs = np.zeros(max(len(word) - width + 1, 0), np.uint64)
    for i in range(width):
        runs *= np.uint64(_BASE)
        runs += word[i:i + len(runs)]
    runs = mix(runs)
    value, fresh = np.empty(begin[-1], np.uint64), np.ones(begin[-1], bool)
    for i in np.flatnonzero(size):
        a, b, w = begin[i], begin[i + 1], first[i]
        part = value[a:b]
        if count[i] >= width:
            part[:] = runs[w:w + b - a]
            part.sort()
            np.not_equal(part[1:], part[:-1], out=fresh[a + 1:b])
        else:
            part[0] = sum(int(x) * 31**k for k, x in enumerate(word[w:w + count[i]], 1)) % 2**64
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return value[fresh], kept[begin]
