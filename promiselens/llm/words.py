"""Word hashes of UTF-8 text, computed on whole byte arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Every helper works on the raw bytes of one text, so texts are never decoded or split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\v\f\r "
_SLICE = 1 << 17  # bytes hashed at once, to bound what is made from them
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITE_SPACE)] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column without copying, and where each text begins and the last ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    return np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8), offsets


def portions(column: pa.Array, most: int = 1 << 21) -> Iterator[pa.Array]:
    """Parts of a string column with up to ``most`` bytes, or one longer text, to bound what is made from them."""
    offsets, start = text_bytes(column)[1], 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield column.slice(start, end - start)
        start = end


def texts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The UTF-8 bytes of each text of an Arrow string column; None for null."""
    data, offsets = text_bytes(column)
    for i, valid in enumerate(column.is_valid().to_numpy(zero_copy_only=False)):
        yield data[offsets[i] : offsets[i + 1]] if valid else None


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, in order. Long texts are hashed slice by slice, cut between words."""
    found = []
    while data.size:
        end = data.size
        if end > _SLICE:
            gaps = np.flatnonzero(IS_SPACE[data[:_SLICE]])
            if not gaps.size:
                gaps = np.flatnonzero(IS_SPACE[data])
            end = int(gaps[-1] if gaps.size and gaps[-1] < _SLICE else gaps[0] if gaps.size else data.size - 1) + 1
        found.append(_slice_hashes(data[:end]))
        data = data[end:]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(1 << 14, 1 << int(data.size).bit_length()))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive words, in order; none if the text has fewer words."""
    if words.size < size:
        return np.zeros(0, np.uint64)
    count = words.size - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mix(total)
