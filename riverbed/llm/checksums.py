"""CRC-32 checksums of many short runs of bytes at a time."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

from riverbed.llm.words import TextSlice

_POLYNOMIAL = np.uint32(0xEDB88320)  # that of zlib and Ethernet, lowest bit first
_ONES = np.uint32(0xFFFFFFFF)
_LONG = 64  # bytes from which a word is left to zlib

_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _STEP = np.where(_STEP & np.uint32(1), _STEP >> np.uint32(1) ^ _POLYNOMIAL, _STEP >> np.uint32(1))

_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32


def _extended(checksums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each checksum continued over the bytes ``data[start:end]``."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, _LONG), kind="stable")
    first = int(np.count_nonzero(lengths >= _LONG))
    out = checksums.copy()
    for at in order[:first]:
        out[at] = zlib.crc32(data[starts[at] : ends[at]].tobytes(), int(checksums[at]))
    order = order[first:]
    states, places = checksums[order] ^ _ONES, starts[order]
    # Sorted by falling length: after each byte, fewer words from the front on are left.
    left = np.bincount(lengths[order], minlength=_LONG)[::-1].cumsum()[::-1]
    for step in range(_LONG - 1):
        n = left[step + 1]
        if not n:
            break
        states[:n] = _STEP[(states[:n] ^ data[places[:n] + step]) & np.uint32(255)] ^ states[:n] >> np.uint32(8)
    out[order] = states ^ _ONES
    return out


def run_checksums(words: TextSlice, longest: int) -> Iterator[np.ndarray]:
    """Checksums of the 1, 2, ... ``longest`` words from each word on, joined by one space, A-Z in lower case.

    Entries whose run leaves the text have no meaning.
    """
    data = _LOWERED[words.data]
    space = np.frombuffer(b" ", np.uint8)
    one = np.ones(len(words.starts), np.int64)
    checksums = _extended(np.zeros(len(words.starts), np.uint32), data, words.starts, words.ends)
    yield checksums
    for size in range(2, longest + 1):
        checksums = _extended(checksums, space, 0 * one, one)
        shift = np.minimum(np.arange(len(one)) + size - 1, len(one) - 1)
        checksums = _extended(checksums, data, words.starts[shift], words.ends[shift])
        yield checksums
