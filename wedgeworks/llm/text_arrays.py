"""Whole-batch text arithmetic: words and their hashes as numpy arrays over UTF-8 bytes.

Arrow hands a batch of texts over as one byte buffer with offsets. The helpers here work on
that buffer directly, in small pieces, so that neither a Python string nor a
Python loop step is spent on a single word. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is a piece of its own. The arrays made from
#: a piece take up to a hundred times its size.
PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

#: True for the bytes that separate words: space and the control characters 9 to 13.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[32, *range(9, 14)]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Piece:
    """Some consecutive texts of a batch: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a piece: byte range, text index, and per text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a batch of texts into pieces of about ``limit`` bytes, each text whole."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Piece(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words_of(piece: Piece) -> Words:
    """Maximal runs of non-separator bytes; a run never crosses from one text into the next."""
    n = len(piece.data)
    solid = ~SEPARATOR[piece.data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[piece.offsets] = True
    before = np.empty(n, dtype=bool)
    before[:1] = True
    np.logical_not(solid[:-1], out=before[1:])
    before |= cut[:-1]
    after = np.empty(n, dtype=bool)
    after[-1:] = True
    np.logical_not(solid[1:], out=after[:-1])
    after |= cut[1:]
    start = np.flatnonzero(solid & before)
    end = np.flatnonzero(solid & after) + 1
    bounds = np.searchsorted(start, piece.offsets)
    text = np.repeat(np.arange(len(piece)), np.diff(bounds))
    return Words(start, end, text, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        size = max(n, 4 * PIECE_BYTES)
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 16 * PIECE_BYTES:
            _powers[kind] = have
    return have


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range ``[start, end)``, from running sums of a polynomial."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, n + 1)[:n], out=sums[1:])
    value = (sums[end] - sums[start]) * _power_table("down", _INVERSE, n + 1)[start]
    return mix(value + (end - start).astype(np.uint64))
