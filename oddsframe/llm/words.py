"""Word hashes of whole Arrow batches, computed over the raw UTF-8 bytes with numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Documents are handled in blocks of bounded size, so memory does not depend on how
many rows an Arrow batch holds; a text longer than a block is hashed piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Bytes of text whose words are held at once.
BLOCK_BYTES = 4 << 20
#: Bytes hashed in one vector step; small enough to stay in a core's cache.
STEP_BYTES = 1 << 15

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_ODD, STEP_BYTES + 1)
_INVERSE = _powers(pow(_ODD, -1, 1 << 64), STEP_BYTES + 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _polynomial(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data`` (at most STEP_BYTES long) that does not depend on where the span lies."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _POWER[: len(data)], out=total[1:])
    return (total[ends] - total[starts]) * _INVERSE[starts]


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit hash of every word in a byte array."""
    solid = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + STEP_BYTES, "right"))
        if to > at:
            hashes[at:to] = _polynomial(data[base:ends[to - 1]], starts[at:to] - base, ends[at:to] - base)
        else:  # one word longer than a step: fold the hashes of its pieces
            folded = np.uint64(0)
            for lo in range(int(base), int(ends[at]), STEP_BYTES):
                piece = data[lo:min(lo + STEP_BYTES, int(ends[at]))]
                folded = mix(folded + _polynomial(piece, np.array([0]), np.array([len(piece)])))[0]
            hashes[at], to = folded, at + 1
        at = to
    return starts, mix(hashes)


class Block(NamedTuple):
    """Words of the documents ``first`` to ``first + len(counts) - 1`` of a batch, in reading order."""

    first: int
    counts: np.ndarray
    hashes: np.ndarray

    @property
    def docs(self) -> np.ndarray:
        """For every word, the position of its document within the block."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def word_blocks(texts: list[bytes | None], block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Hash the words of a list of UTF-8 texts (null counts as empty), a block of documents at a time."""
    first = 0
    while first < len(texts):
        size, to = 0, first
        while to < len(texts) and (to == first or size + len(texts[to] or b"") < block_bytes):
            size += len(texts[to] or b"") + 1
            to += 1
        part = [t or b"" for t in texts[first:to]]
        starts, hashes = hash_words(np.frombuffer(b"\n".join(part), np.uint8))
        ends = np.cumsum([len(t) + 1 for t in part])
        yield Block(first, np.diff(np.searchsorted(starts, ends), prepend=0), hashes)
        first = to


def windows(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one document, and the word position each run starts at."""
    n = len(block.hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    docs = block.docs
    at = np.flatnonzero(docs[:n] == docs[width - 1:])
    rolled = block.hashes[:n].copy()
    for k in range(1, width):
        rolled *= np.uint64(_ODD)
        rolled += block.hashes[k:n + k]
    return mix(rolled[at]), at
