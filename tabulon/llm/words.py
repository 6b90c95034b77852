"""Vectorised word and shingle hashing over the UTF-8 bytes of a batch of texts.

A word is a maximal run of bytes other than space and tab to carriage return;
A-Z are lower-cased, all other characters are kept. Such separators never occur
inside a multi-byte character, so bytes and code points split alike. Texts are
taken in chunks of bounded bytes; one longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive texts: hash, byte span in the chunk, and texts' word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and byte offsets of an Arrow string column; nulls count as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most `limit` bytes each, or one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts in `data` whose byte offsets are `bounds` (from 0)."""
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_SEPARATOR[data]
    edges = inside[1:] != inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text that ends in a word, next to one that begins with one
    at = np.flatnonzero(edges)
    starts, ends = at[0::2], at[1::2]
    if len(joined):
        joined = np.unique(joined)
        starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
    power, inverse = _powers_up_to(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[_LOWER[data]] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within each text, with offsets per text.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(words.offsets)
    n = len(words.hashes)
    full = np.maximum(counts - size + 1, 0)
    per_text = np.where(counts >= size, full, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    out = np.zeros(offsets[-1], dtype=np.uint64)
    factors = [np.uint64(pow(_BASE, 2 * k + 1, 1 << 64)) for k in range(size)]
    if n >= size:
        rolled = np.zeros(n - size + 1, dtype=np.uint64)
        for k, factor in enumerate(factors):
            rolled += words.hashes[k : n - size + 1 + k] * factor
        valid = np.arange(n) + size <= np.repeat(words.offsets[1:], counts)
        out[np.repeat(counts >= size, per_text)] = mix(rolled[valid[: n - size + 1]])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
        total = np.uint64(len(own))
        for word, factor in zip(own, factors, strict=False):
            total = np.uint64((int(total) + int(word) * int(factor)) % (1 << 64))
        out[offsets[i]] = mix(np.array([total], dtype=np.uint64))[0]
    return out, offsets


_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mark_words(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII punctuation and control characters turned into spaces."""
    return np.where(_PUNCTUATION[data], np.uint8(0x20), data)


def pack(hashes: np.ndarray, bits: int = 0) -> bytes:
    """40 bits of each hash, after `bits` leading ones that all have in common."""
    return (hashes << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(">u8").ravel().astype(np.uint64)
