"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte buffer with the offset of each text.  Word limits
come from byte masks and word hashes from one running sum, so no Python object
is made per word.  Working memory is about 60 times the larger of ``CHUNK``
and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time.
CHUNK = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: Random odd code of each byte value, and the same with A-Z read as a-z.
EXACT, CASELESS = _CODES, _CODES[_LOWER]
_powers: dict[int, np.ndarray] = {}


class Chunk(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 2`` of a batch."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte limits of words; ``of[i]:of[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[Chunk]:
    """Runs of whole texts of about ``size`` bytes; a longer text comes alone. Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + 4095, len(texts))
        yield Chunk(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


def words(chunk: Chunk, cut: np.ndarray | None = None) -> Words:
    """Runs without ASCII white space; ``cut`` marks bytes that begin a new word as well."""
    n = len(chunk.data)
    inside = ~SPACE[chunk.data]
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    if cut is not None:
        edge[:n] |= cut
    starts, ends = inside.copy(), inside.copy()
    if n:
        starts[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, CHUNK), base, np.uint64)
        factors[0] = 1
        table = np.cumprod(factors)
        if n > 4 * CHUNK:
            return table
        _powers[base] = table
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(chunk: Chunk, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hash of the bytes between each start and end."""
    n = len(chunk.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[chunk.data] * _power(_MULTIPLIER, n), out=total[1:])
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    return mixed((total[ends] - total[starts]) * _power(inverse, n + 1)[starts])
