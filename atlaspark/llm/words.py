"""Vectorised word and shingle hashing over Arrow batches of texts.

A word is a run of bytes other than space and tab to carriage return; A-Z
count as lower case.  Hashes are 64-bit and do not depend on the batch a text
arrives in.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once: temporary arrays take about 50 times as much.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)[_LOWERED]
_CODES[IS_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice of texts; ``first[i]`` is the index of text i's first word."""

    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def plain_text(column: pa.Array) -> pa.Array:
    """The column as 64-bit-offset strings, null as the empty text."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0) and bytes of a non-null large_string array, without copying the bytes."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return at - at[0], body[at[0] : at[-1]]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of whole texts of about ``most`` bytes, each with its first index."""
    at, _ = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
        yield begin, texts.slice(begin, end - begin)
        begin = end


def words(texts: pa.Array) -> Words:
    """Hash every word of a slice of texts; start and end are byte offsets within the slice."""
    at, body = text_bytes(texts)
    if not len(body):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(at), np.int64), none.astype(np.uint64), none, none)
    space = IS_SPACE[body]
    edge = np.zeros(len(body) + 1, bool)
    edge[at] = True
    before = edge[:-1].copy()
    before[1:] |= space[:-1]
    start = np.flatnonzero(before & ~space)
    after = edge[1:].copy()
    after[:-1] |= space[1:]
    end = np.flatnonzero(after & ~space) + 1
    if not len(start):
        return Words(np.zeros(len(at), np.int64), np.zeros(0, np.uint64), start, end)
    spans = np.diff(np.append(start, len(body)))
    powers = np.multiply.accumulate(np.full(int(spans.max()), _BASE))
    place = np.arange(start[0], len(body)) - np.repeat(start, spans)
    hashes = np.add.reduceat(_CODES[body[start[0]:]] * powers[place], start - start[0])
    return Words(np.searchsorted(start, at), mix(hashes), start, end)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, ignoring text borders."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = (total + hashes[j : j + n]) * _BASE
    return mix(total)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct ``k``-word shingles; shorter texts give one of all their words."""
    got = words(texts)
    long = runs(got.hashes, k)
    for a, b in zip(got.first[:-1].tolist(), got.first[1:].tolist()):
        if b - a >= k:
            yield np.unique(long[a : b - k + 1])
        elif b > a:
            yield runs(got.hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield got.hashes[:0]
