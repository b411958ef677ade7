"""Vectorised hashes of the words of many texts at once.

A word's hash comes from two entries of a running polynomial over all bytes of a
block, so its cost doesn't depend on how many words there are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
SPACE = np.zeros(256, np.bool_)
SPACE[[32, *range(9, 14)]] = True
#: Everything in ASCII but digits and letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A to Z hash as a to z


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser, so that sums of hashes don't cancel out."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ``breaks`` (white space) in all texts, A to Z lower-cased.

    Returns their hashes, their starts and ends in the bytes of the array, and for
    each text the index of its first word, with the number of words at the end.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = ~breaks[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = 1 << max(16, int(len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(int(_BASE), size)[: len(data)], out=total[1:])
    hashes = mix((total[stops] - total[starts]) * _powers(int(_INVERSE), size)[starts])
    return hashes, starts, stops, np.searchsorted(starts, offsets)


def shingle_hashes(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of each text, and each text's first index in them.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | _U(1)
    words = np.diff(firsts)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    where = np.concatenate(([0], np.cumsum(counts)))
    # The k-th shingle of a text starts at its k-th word.
    at = np.arange(where[-1]) + np.repeat(firsts[:-1] - where[:-1], counts)
    length = np.repeat(np.minimum(words, width), counts)
    sums = length.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    for k in range(width):
        sums += np.where(length > k, padded[at + k] * factors[k], _U(0))
    return mix(sums), where
