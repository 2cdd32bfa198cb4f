"""Hashes of words and word windows for whole Arrow text columns, in numpy.

Texts stay UTF-8 bytes.  A string's hash is a polynomial over its bytes or words modulo
2**64, so that any window's hash is a difference of two prefix sums.  Long regular words can
collide in such a polynomial whatever its base, so a word's hash also takes in a second one, modulo a prime.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_083_193_459

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)
_prime_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


def prime_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the second base and of its inverse modulo the prime."""
    global _prime_powers
    if len(_prime_powers[0]) < n:
        size = 1 << max(n - 1, 1 << 16).bit_length()
        tables = []
        for factor in (_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)):
            table = np.ones(1, dtype=np.uint64)
            while len(table) < size:
                table = np.concatenate([table, table * np.uint64(pow(factor, len(table), _PRIME)) % np.uint64(_PRIME)])
            tables.append(table)
        _prime_powers = tables[0], tables[1]
    return _prime_powers[0][:n], _prime_powers[1][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_LOWERED = _BYTES.copy()
_LOWERED[65:91] = _BYTES[97:123]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), offsets


def slices(offsets: np.ndarray, most_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows that hold about `most_bytes` each, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per range of rows: first row, last row + 1, the hash of each word, and each row's word offsets.

    `lower` folds A-Z to a-z.  Only ASCII white space separates words.
    """
    data, offsets = text_bytes(texts)
    table = _LOWERED if lower else _BYTES
    small = table % np.uint64(_PRIME)
    for first, last in slices(offsets):
        part = data[offsets[first]:offsets[last]]
        rows = offsets[first:last + 1] - offsets[first]
        if not len(part):
            yield first, last, np.zeros(0, dtype=np.uint64), np.zeros(last - first + 1, dtype=np.int64)
            continue
        inside = _IS_WORD[part]
        before = np.concatenate([[False], inside[:-1]])
        before[rows[:-1][rows[:-1] < len(part)]] = False
        after = np.concatenate([inside[1:], [False]])
        after[rows[1:][rows[1:] > 0] - 1] = False
        begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        power, inverse = powers(len(part))
        prefix = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(table[part] * power, dtype=np.uint64)])
        hashes = (prefix[end] - prefix[begin]) * inverse[begin]
        power, inverse = prime_powers(len(part))
        # each term is below 2**31 and a slice has at most 2**31 bytes, so the sums do not overflow
        prefix = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(small[part] * power % np.uint64(_PRIME), dtype=np.uint64)])
        second = (prefix[end] - prefix[begin]) % np.uint64(_PRIME) * inverse[begin] % np.uint64(_PRIME)
        yield first, last, mixed(hashes ^ mixed(second)), np.searchsorted(begin, rows)


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive values."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = powers(len(values))
    prefix = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * power, dtype=np.uint64)])
    return mixed((prefix[length:] - prefix[:-length]) * inverse[:len(values) - length + 1])


def window_rows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Which windows of a range of rows lie inside one row, as a mask over all of them."""
    total = int(bounds[-1])
    if total < length:
        return np.zeros(0, dtype=bool)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return left[:total - length + 1] >= length


def byte_values(data: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each byte, to hash windows of bytes."""
    return _BYTES[data]


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the values from each `begin` up to its `end`."""
    power, inverse = powers(len(values) + 1)
    prefix = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * power[:-1], dtype=np.uint64)])
    return mixed((prefix[end] - prefix[begin]) * inverse[begin])
