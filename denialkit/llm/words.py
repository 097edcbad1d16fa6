"""64-bit fingerprints of the words and shingles of whole texts.

The fingerprints are computed on the byte buffers of Arrow string columns, a batch
at a time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes handled at once inside a task; longer single texts are still taken whole.
SLICE_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BLOCK = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)
_WEIGHT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_WEIGHT = _WEIGHT.copy()
_LOWER_WEIGHT[65:91] = _WEIGHT[97:123]


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; a word is
    ``data[start:end]`` and ``key`` its fingerprint.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Locate and fingerprint every word; ``lower`` folds A-Z to a-z first.

    ``gaps`` tells for each byte whether it separates words; by default white space does.
    """
    data, offsets = text_buffer(texts)
    n = len(data)
    inside = ~gaps[data]
    edge = offsets[(offsets > 0) & (offsets < n)]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    before[edge] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[edge - 1] = False
    end = np.flatnonzero(inside & ~after) + 1

    # A word's key is the polynomial of its bytes; it is the difference of two running
    # sums, divided by the power at which the word begins.
    weight = _LOWER_WEIGHT if lower else _WEIGHT
    at_start, at_end = np.zeros(len(start), np.uint64), np.zeros(len(end), np.uint64)
    carry, unit = np.uint64(0), 1
    shift = np.ones(n // _BLOCK + 1, dtype=np.uint64)
    back = int(_INVERSE[1])
    for b, i in enumerate(range(0, n, _BLOCK)):
        part = data[i:i + _BLOCK]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(weight[part] * _POWER[:len(part)], out=sums[1:])
        sums = sums * np.uint64(unit) + carry
        lo, hi = np.searchsorted(start, (i, i + len(part)))
        at_start[lo:hi] = sums[start[lo:hi] - i]
        lo, hi = np.searchsorted(end, (i + 1, i + len(part) + 1))
        at_end[lo:hi] = sums[end[lo:hi] - i]
        carry = sums[-1]
        shift[b] = pow(back, i, 1 << 64)
        unit = unit * pow(_BASE, _BLOCK, 1 << 64) & _MASK
    key = mix((at_end - at_start) * _INVERSE[start % _BLOCK] * shift[start // _BLOCK])
    return Words(data, np.searchsorted(start, offsets), start, end, key)


def combine(keys: np.ndarray, k: int) -> np.ndarray:
    """Fingerprint of each run of ``k`` consecutive keys."""
    n = max(0, len(keys) - k + 1)
    total = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + keys[i:i + n]
    return mix(total)


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct ``k``-word shingles.  A text with fewer words
    has its whole sequence as its one shingle; a text without words has none."""
    runs = combine(words.key, k)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= k:
            yield np.unique(runs[a:b - k + 1])
        elif b > a:
            yield combine(words.key[a:b], b - a)
        else:
            yield np.zeros(0, dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return np.ascontiguousarray(x, dtype=np.uint64).view(np.int64)
