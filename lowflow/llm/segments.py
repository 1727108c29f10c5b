"""Tokenise a corpus by its distinct segments.

A tokenizer never joins characters across certain limits, such as white space.
Texts are cut there and each distinct segment is encoded once per worker, which
gives the ids of the whole text at a fraction of the time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lowflow.llm.bytetext import EXACT, Chunk, Words, hashes

#: Distinct segments that a worker remembers before it starts anew.
REMEMBERED = 2_000_000


class SegmentEncoder:
    """Ids of segments by their hash, in sorted arrays."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(self, chunk: Chunk, segments: Words, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each text begin (and the last ends)."""
        distinct, first, which = np.unique(hashes(chunk, segments.starts, segments.ends, codes), return_index=True, return_inverse=True)
        spot = np.searchsorted(self.keys, distinct)
        known = spot < len(self.keys)
        known[known] = self.keys[spot[known]] == distinct[known]
        if not known.all():
            if len(self.keys) > self.remembered:
                self._forget()
                known[:] = False
            self._learn(chunk, distinct[~known], segments.starts[first[~known]], segments.ends[first[~known]])
            spot = np.searchsorted(self.keys, distinct)
        at, size = self.at[spot][which], self.size[spot][which]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        flat = self.ids[np.arange(total) + np.repeat(at - ends + size, size)]
        return flat, np.concatenate([[0], ends])[segments.of]

    def _learn(self, chunk: Chunk, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = chunk.data.tobytes()
        found = self.encode([data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())])
        size = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.int32, int(size.sum()))])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, size])[order]
