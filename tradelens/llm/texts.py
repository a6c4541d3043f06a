"""Vectorised hashing of words and byte strings, shared by the corpus operators.

Hashes are polynomials over the bytes modulo 2**64.  Prefix sums give the hash
of any byte range of a text in constant time, so no string is cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20  # bytes hashed at a time, which bounds the memory of one step

# Bytes 0-255 as numbers from 1, with A-Z as a-z.
_LOWERED = np.arange(1, 257, dtype=_U)
_LOWERED[65:91] = _LOWERED[97:123]
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int, inverse: bool) -> np.ndarray:
    p = np.full(n, _U(pow(int(_BASE), -1, 1 << 64)) if inverse else _BASE, dtype=_U)
    p[:1] = 1
    return np.cumprod(p, dtype=_U)


_READY = {inverse: _powers(_BLOCK + 4096, inverse) for inverse in (False, True)}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse."""
    ready = _READY[inverse]
    return ready[:n] if n <= len(ready) else _powers(n, inverse)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def _blocks(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces of about one block, cut at white space."""
    start = 0
    while len(text) - start > _BLOCK:
        end = start + _BLOCK
        codes = np.frombuffer(text, np.uint8, end - start, start)
        white = np.flatnonzero(_WHITE[codes])
        if len(white):
            end = start + int(white[-1]) + 1
        else:  # one word longer than a block: keep it whole
            rest = np.frombuffer(text, np.uint8, -1, end)
            after = np.flatnonzero(_WHITE[rest])
            end = end + int(after[0]) if len(after) else len(text)
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each white-space separated word, A-Z taken as a-z."""
    found = []
    for piece in _blocks(text):
        codes = np.frombuffer(piece, np.uint8)
        n = len(codes)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _WHITE[codes], [True]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, dtype=_U)
        np.cumsum(_LOWERED[codes] * powers(n), out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * powers(n, inverse=True)[starts]))
    return np.concatenate(found)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words.  A text of
    fewer words is one run; a text without words has none."""
    words = word_hashes(text) if text else np.zeros(0, _U)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, _U(width), dtype=_U)
    for i in range(width):
        runs = runs * _U(0xD6E8FEB86659FD93) + words[i:len(words) - width + 1 + i]
    return np.unique(mix(runs))


def range_hashes(text: bytes, length: int) -> np.ndarray:
    """The hash of each ``length``-byte string of ``text``, by start."""
    n = len(text)
    if n < length:
        return np.zeros(0, _U)
    codes = np.frombuffer(text, np.uint8).astype(_U) + _U(1)
    found = np.zeros(n - length + 1, dtype=_U)
    for start in range(0, n - length + 1, _BLOCK):
        part = codes[start:start + _BLOCK + length - 1]
        m = len(part)
        sums = np.zeros(m + 1, dtype=_U)
        np.cumsum(part * powers(m), out=sums[1:])
        k = m - length + 1
        found[start:start + k] = (sums[length:] - sums[:k]) * powers(k, inverse=True)
    return mix(found)


def span_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of the given byte ranges of ``text``."""
    n = len(text)
    sums = np.zeros(n + 1, dtype=_U)
    np.cumsum((np.frombuffer(text, np.uint8).astype(_U) + _U(1)) * powers(n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(n + 1, inverse=True)[starts] + (ends - starts).astype(_U))
