"""Encode every distinct segment of text once per worker and look the rest up.

Text repeats its words. A segment cache hashes all segments of a piece with numpy, sends only
those it has not seen to the encoder, and returns the ids of all of them by array lookups.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wedgeworks.llm.text_arrays import range_hashes


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive ranges: ``starts[0] .. + lengths[0]``, then the next range."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class SegmentCache:
    """Ids by segment. ``encode`` maps texts to all their ids in a row and each text's number of ids.

    The cache starts afresh once it holds ``limit`` segments, which bounds a worker's memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_500_000):
        self._encode = encode
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._start = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int32)
        self._ids = np.zeros(1 << 16, np.int32)
        self._used = 0

    def _add(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        ids, length = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())])
        total = len(ids)
        while self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:self._used + total] = ids
        first = self._used + np.cumsum(length) - length
        self._used += total
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._start = np.insert(self._start, at, first)
        self._length = np.insert(self._length, at, length)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments one after another, and the number of ids of each segment."""
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        keys, first, which = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self._keys) > self._limit:
            self._clear()
        at = np.searchsorted(self._keys, keys)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        if len(new):
            self._add(data, keys[new], start[first[new]], end[first[new]])
            at = np.searchsorted(self._keys, keys)
        length = self._length[at][which]
        return self._ids[spread(self._start[at][which], length)], length
