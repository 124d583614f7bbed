"""Hashes of words and word windows, computed with numpy over the bytes of an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
#: Bytes hashed at once; a batch of longer texts is cut between documents, a longer text stands alone.
BLOCK = 1 << 20
_ODD = _U(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(_INVERSE, BLOCK + 1)


class Words:
    """Words of consecutive texts: ``hashes``, ``starts`` and ``ends`` (bytes), and ``first``.

    The words of text ``i`` are ``first[i]`` to ``first[i + 1]``. ``data`` holds the bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool) -> None:
        inside = np.empty(len(data) + 2, bool)
        inside[0] = inside[-1] = False
        np.logical_not(_GAP[data], out=inside[1:-1])
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        self.data, self.starts, self.ends = data, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, bounds)
        up, down = _UP, _DOWN
        if len(data) > BLOCK:
            up, down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _BYTES)[data] * up[:len(data)], out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; the last ``size - 1`` of a text don't count."""
        h = self.hashes
        n = max(len(h) - size + 1, 0)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = out * _ODD + h[k:k + n]
        return mix(out)


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """``(index of the first text, Words)`` for consecutive runs of texts; NULL is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(int(np.searchsorted(bounds, bounds[at] + BLOCK, "right")) - 1, at + 1)
        to = min(to, len(texts))
        yield at, Words(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], lower)
        at = to
