"""Words, lines and n-gram hashes of whole texts, computed on Arrow buffers with numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). A null text has no words. Every
function works on slices of a few megabytes, so memory stays bounded by the
slice size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1 << 12

# Kinds of bytes: 0 separates; neighbouring bytes of one other kind belong together.
_WORD_KINDS = np.ones(256, np.uint8)
_WORD_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_TOKEN_KINDS = _WORD_KINDS.copy()
_TOKEN_KINDS[[b for b in range(33, 128) if not chr(b).isalnum()]] = 2
_PLAIN_KINDS = (_TOKEN_KINDS == 1).astype(np.uint8)
_PLAIN_KINDS[:48] = _PLAIN_KINDS[127] = 0  # control characters

_random = np.random.default_rng(20_240_607)
_BYTE_CODES = _random.integers(1, 2**63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so they have inverses modulo 2**64
_CHAINS = (np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9FB21C651E98DF25))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self._bases = (base, pow(base, -1, 2**64))
        self._tables = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = max(n, SLICE_BYTES + 1)
            grown = []
            for base in self._bases:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                grown.append(np.multiply.accumulate(steps))
            self._tables = tuple(grown)
        return self._tables


_POWERS = tuple(_Powers(base) for base in _BASES)


@dataclass
class TextSlice:
    """Consecutive rows ``first`` to ``last`` (exclusive) of a batch, with the words of their texts.

    ``data`` holds the texts' UTF-8 bytes end to end and ``offsets`` each
    text's bounds in it. Word ``i`` is ``data[starts[i]:ends[i]]``; the words
    of row ``r`` are ``bounds[r]`` to ``bounds[r + 1]``.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first

    @property
    def word_rows(self) -> np.ndarray:
        """The row (from 0 within the slice) of every word."""
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def hashes(self, lower: bool = False, which: int = 0) -> np.ndarray:
        """A 64-bit hash of every word; ``which`` picks one of two independent hashes."""
        codes = _BYTE_CODES[which]
        powers, inverses = _POWERS[which].upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((codes[_LOWERED] if lower else codes)[self.data] * powers[: len(self.data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverses[self.starts])

    def chained(self, hashes: np.ndarray, n: int, which: int = 0) -> np.ndarray:
        """A hash of the ``n`` words from each word on, as far as the slice holds so many."""
        count = max(len(hashes) - n + 1, 0)
        chain = np.zeros(count, np.uint64)
        for k in range(n):
            chain *= _CHAINS[which]
            chain += hashes[k : k + count]
        return chain

    def room(self) -> np.ndarray:
        """For every word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.starts))

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies inside one text."""
        chain = self.chained(hashes, n)
        at = np.flatnonzero(self.room()[: len(chain)] >= n)
        return at, mix(chain[at] + np.uint64(n))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of one Arrow column in slices of about ``slice_bytes``; a longer text is a slice of its own."""
    return _slices(texts, _WORD_KINDS, slice_bytes)


def token_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """As :func:`text_slices`, with words cut further into runs of ASCII marks and runs of other characters."""
    return _slices(texts, _TOKEN_KINDS, slice_bytes)


def plain_word_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """As :func:`text_slices`, but words are runs of ASCII letters and digits and of characters outside ASCII."""
    return _slices(texts, _PLAIN_KINDS, slice_bytes)


def _slices(texts: pa.Array, kinds: np.ndarray, slice_bytes: int) -> Iterator[TextSlice]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(first + 1, last), first + SLICE_ROWS, len(texts))
        yield _slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], kinds)
        first = last


def _slice(first: int, last: int, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> TextSlice:
    kind = kinds[data]
    border = np.ones(len(data) + 1, dtype=bool)  # between byte i - 1 and byte i
    np.not_equal(kind[1:], kind[:-1], out=border[1:-1])
    border[offsets] = True
    starts = np.flatnonzero(border[:-1] & (kind > 0))
    ends = np.flatnonzero(border[1:] & (kind > 0)) + 1
    return TextSlice(first, last, data, offsets, starts, ends, np.searchsorted(starts, offsets))
