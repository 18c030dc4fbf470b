"""Words of many texts at once, as numpy arrays.

Words are runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
_SLICE = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


class Words:
    """The words of some texts laid end to end: bounds, hashes and each word's text."""

    def __init__(self, data: np.ndarray, text_starts: np.ndarray):
        self.data = _LOWER[data]
        inside = _IN_WORD[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = text_starts[(text_starts > 0) & (text_starts < len(data))]
        first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(MULTIPLIER, len(data)), out=sums[1:])
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * _powers(_INVERSE, len(data) + 1)[self.starts])
        #: For each text, its first word; then the number of words.
        self.bounds = np.searchsorted(self.starts, np.append(text_starts, len(data)))

    def joined(self, first: int, n: int) -> bytes:
        return b" ".join(self.data[self.starts[i] : self.ends[i]].tobytes() for i in range(first, first + n))


def laid_out(texts: list[bytes]) -> Words:
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    return Words(np.frombuffer(b"".join(texts), np.uint8), starts)


def slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    held, size, first = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        data = (text.as_py() or "").encode("utf-8", "replace")
        if held and size + len(data) > _SLICE:
            yield first, held
            held, size, first = [], 0, i
        held.append(data)
        size += len(data)
    if held:
        yield first, held
