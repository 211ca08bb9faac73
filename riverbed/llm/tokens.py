"""Token ids of whole texts with a public tokenizer, fast enough for large corpora.

The byte-pair tokenizers used here never join characters across the border
between a word and the white space after it. A text can therefore be encoded
piece by piece (white space and the word that follows it), and every worker
keeps the ids of pieces it has met, most of which are frequent words. Arrow
splits many texts at a time and numbers their distinct words, so only these are
looked up one by one. Texts with white space outside ASCII or the name of a
special token are encoded whole.

Python workers live on after a task and serve later steps of a job, so what an
encoder has freed goes back to the system after every few megabytes of text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_PIECES = 1_000_000

_PIECES = re.compile(r"\s*\S+|\s+", re.ASCII)
_WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_SPACE_AFTER_SPACE = tuple(space + " " for space in " \n\t\r\v\f")
_CHARACTERS_AT_ONCE = 1 << 22
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, not to the tokenizers
_WORDS_AT_ONCE = 128
_TEXTS_AT_ONCE = 64  # the tokenizer's own results take far more memory than the ids


class _Pieces:
    """Ids by piece. When full, the pieces that have not been met for longest are forgotten."""

    def __init__(self, encode: Callable[[list[str]], Iterable[tuple[str, bytes]]], marks: Callable[[str], bytes]) -> None:
        self._encode, self._marks = encode, marks
        self._known, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self._met, self._now = np.zeros(0, np.int64), 0  # when each piece was last met

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of every piece, in order."""
        # Marks after a letter are tokens of their own, so the bare word's ids come first, then theirs.
        words = pc.utf8_rtrim(pieces, characters=punctuation)
        words = pc.if_else(pc.utf8_is_alpha(pc.utf8_slice_codeunits(words, -1)), words, pieces)
        places = self._places(words)
        ids = self._ids.take(places)
        self._forget()
        sizes = pc.subtract(pc.binary_length(pieces), pc.binary_length(words)).to_numpy()
        marked = np.flatnonzero(sizes)
        if not len(marked):
            return ids
        ends = [self._marks(piece[-size:]) for piece, size in zip(_strings(pieces.take(marked)), sizes[marked].tolist())]
        mask = pa.array(sizes > 0)
        whole = pc.binary_join_element_wise(ids.filter(mask), pa.array(ends, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
        return pc.replace_with_mask(ids, mask, whole)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, after learning those that are new."""
        found = pc.index_in(words, value_set=self._known)
        missing = found.is_null()
        new = words.filter(missing).dictionary_encode()
        places = found.fill_null(0).to_numpy().copy()
        if len(new):
            ids = dict(self._encode(distinct := _strings(new.dictionary)))
            places[missing.to_numpy(zero_copy_only=False)] = new.indices.to_numpy() + len(self._known)
            self._known = pa.concat_arrays([self._known, new.dictionary])
            self._ids = pa.concat_arrays([self._ids, pa.array(map(ids.__getitem__, distinct), pa.large_binary())])
            self._met = np.concatenate([self._met, np.zeros(len(distinct), np.int64)])
        self._now += 1
        self._met[places] = self._now
        return places

    def _forget(self) -> None:
        if len(self._known) > CACHED_PIECES:
            kept = np.argsort(self._met, kind="stable")[-CACHED_PIECES // 2 :]
            self._known, self._ids, self._met = self._known.take(kept), self._ids.take(kept), self._met[kept]


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist


def _return_freed_memory() -> None:
    """Give the system back what Arrow, and Python with its libraries, hold without using it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens.

    The name of a special token in a text gets that token's id.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self._tokenizer = Tokenizer.from_str(definition)
        names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._names = {*names, *map(str.lower, names)}  # a text in small letters may hold a name that it did not hold before
        self._lowers = '"Lowercase"' in json.dumps(json.loads(definition)["normalizer"])
        tokens = self._tokenizer.get_vocab()
        self._ends, self._starts = np.zeros((2, max(tokens.values()) + 1), bool)
        for token, i in tokens.items():
            self._ends[i], self._starts[i] = token.endswith("</w>"), token.startswith("\u0120")
        self._drops_space = self._whole([" \n"]) == [b""]
        marks = lru_cache(maxsize=10_000)(lambda run: self._whole([run])[0])
        self._pieces = _Pieces(self._alone, marks)
        self._spaced = _Pieces(self._after_space, marks)

    def _whole(self, texts: list[str]) -> list[bytes]:
        ids: list[bytes] = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            encodings = self._tokenizer.encode_batch_fast(texts[at : at + _TEXTS_AT_ONCE], add_special_tokens=False)
            ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return ids

    def _alone(self, pieces: list[str]) -> Iterable[tuple[str, bytes]]:
        return zip(pieces, self._whole(pieces))

    def _after_space(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Each word with its ids after a space. Most words are encoded many at a time.

        Their first or last token shows where each of them begins or ends. Where
        words end with a token of their own kind, only those of letters alone
        are sure to have one such token.
        """
        single = str.isalpha if self._drops_space else lambda word: word[-1:].strip()
        letters = [word for word in words if single(word)]
        others = [word for word in words if not single(word)]
        yield from zip(others, self._whole([" " + word for word in others]))
        groups = [letters[at : at + _WORDS_AT_ONCE] for at in range(0, len(letters), _WORDS_AT_ONCE)]
        for group, packed in zip(groups, self._whole([" " + " ".join(group) for group in groups])):
            ids = np.frombuffer(packed, np.uint32)
            borders = np.flatnonzero(self._ends[ids[:-1]] | self._starts[ids[1:]]) + 1
            if len(borders) + 1 != len(group):
                yield from zip(group, self._whole([" " + word for word in group]))
                continue
            bounds = [0, *(4 * borders).tolist(), len(packed)]
            yield from zip(group, map(packed.__getitem__, map(slice, bounds, bounds[1:])))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for an empty or null text."""
        out: list[bytes] = []
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= _CHARACTERS_AT_ONCE:
                out += self._encode(waiting)
                waiting, size = [], 0
                _return_freed_memory()
        if waiting:
            out += self._encode(waiting)
            _return_freed_memory()
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        pieces: list[str] = []  # as they stand in the texts
        spaced: list[str | None] = []  # the rest of each text, whose words all follow one space
        ends: list[int | None] = []
        for text in texts:
            if self._lowers:  # a capital sigma's small form depends on its place, so the tokenizer chooses it
                text = text.replace("\u0130", "i\u0307") if "\u03a3" in text else text.lower()
            rest = None
            if any(map(text.__contains__, self._names)) or (
                any(map(text.__contains__, _SEPARATORS)) if text.isascii() else _WIDE_SPACE.search(text)
            ):
                ends.append(None)
            else:
                if self._drops_space:
                    rest = text
                elif any(map(text.__contains__, _SPACE_AFTER_SPACE)):
                    pieces += _PIECES.findall(text)
                else:
                    first, space, after = text.partition(" ")
                    pieces.append(first)
                    rest = after if space else None
                ends.append(len(pieces))
            spaced.append(rest)
        data, bounds = self._joined(self._pieces, pa.array(pieces, pa.large_string()))
        out, piece = [], 0
        for text, end, rest_ids in zip(texts, ends, self._spaced_words(spaced)):
            if end is None:
                out += self._whole([text])
                continue
            out.append(data[bounds[piece] : bounds[end]] + rest_ids)
            piece = end
        return out

    def _spaced_words(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text's words, all taken as after a space; none for null."""
        column = pa.array(texts, pa.large_string())
        words = pc.ascii_split_whitespace(column) if self._drops_space else pc.split_pattern(column, " ")
        data, bounds = self._joined(self._spaced, words.values)
        return [data[start:end] for start, end in pairwise(bounds[words.offsets.to_numpy()].tolist())]

    @staticmethod
    def _joined(table: _Pieces, pieces: pa.Array) -> tuple[bytes, np.ndarray]:
        """The ids of all pieces end to end, and the bounds of each piece's bytes in them."""
        numbered = pieces.dictionary_encode()
        ids = table.look_up(numbered.dictionary).take(numbered.indices)
        _, bounds, data = ids.buffers()
        return memoryview(data or b"").tobytes(), np.frombuffer(bounds, np.int64, len(ids) + 1)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer's JSON definition, kept for the worker's next tasks."""
    return TextEncoder(definition)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; it travels with the job, so executors need no such file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
