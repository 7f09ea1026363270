"""Sets of word shingles as sorted 64-bit hashes, for many texts at once.

Words are runs of characters other than space and the controls U+0009 to
U+000D, with A to Z lower-cased. Hashing runs over the bytes of whole batches:
a running polynomial sum gives the hash of any word by one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += 32
# Bytes hashed at a time: the working arrays stay in the processor's cache.
_CHUNK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _chunks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    chunk, held = [], 0
    for text in texts:
        data = (text or "").encode("utf-8")
        if chunk and held + len(data) > _CHUNK:
            yield chunk
            chunk, held = [], 0
        chunk.append(data)
        held += len(data) + 1
    if chunk:
        yield chunk


def shingle_sets(texts: Sequence[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `words` words.

    A text with fewer words has its whole sequence as one; one without words,
    or null, has an empty set.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b" ".join(chunk) + b" ", np.uint8)
        power, inverse = _powers(max(2 * _CHUNK, 1 << len(data).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(_VALUE[data] * power[:len(data)])]
        edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        word = mix((sums[ends] - sums[starts]) * inverse[starts])
        limits = np.searchsorted(starts, np.cumsum([len(d) + 1 for d in chunk]))
        run = word[:max(0, len(word) - words + 1)]
        for k in range(1, words):
            run = mix(run * np.uint64(_BASE) + word[k:k + len(run)])
        first = 0
        for last in limits:
            if last - first >= words:
                yield np.unique(run[first:last - words + 1])
            else:
                short = word[first:first + 1]
                for k in range(first + 1, last):
                    short = mix(short * np.uint64(_BASE) + word[k:k + 1])
                yield short if last > first else short[:0]
            first = last
