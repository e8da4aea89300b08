"""Word tokenization of text batches into flat arrays, without allocating a Python object per word."""

import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.ragged import parent_indices, concat_ranges

# The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"

# Character classes. Uncased letters and combining marks count as lowercase.
KINDS = LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE, CONTROL = range(7)
_KIND_OF_CATEGORY = {
    "L": LOWER,
    "M": LOWER,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": SYMBOL,
    "Z": SPACE,
    "C": CONTROL,
}

_SPACE_BYTE = ord(" ")
_WORD_WITH_WHITESPACE_PATTERN = re.compile(f"[^{WHITESPACE}]+[{WHITESPACE}]*")

# Odd 64-bit constants: the polynomial hash base and a bit-mixing multiplier.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIX_MULTIPLIER = 0xD6E8FEB86659FD93


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. ``data`` holds each word's UTF-8 bytes and a trailing space. Word ``i``
    starts at byte ``starts[i]``, and text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on whitespace without normalising them."""
        data, offsets = encode_texts(texts)
        return cls.where(data, offsets, ~is_whitespace(data))

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool = True) -> Self:
        """Extract lowercased runs of letters, or of letters and digits if ``digits`` is set."""
        data, offsets = encode_texts(pc.utf8_lower(texts))
        return cls.where(
            data, offsets, classify_bytes(data) <= (DIGIT if digits else UPPER)
        )

    @classmethod
    def where(cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Self:
        """Extract ``in_word`` runs from :func:`encode_texts` output. The mask must exclude each terminating newline."""
        ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        keep, delimited = in_word.copy(), data.copy()
        keep[ends], delimited[ends] = True, _SPACE_BYTE
        starts = np.concatenate([[0], np.flatnonzero(~in_word[keep]) + 1])
        return cls(delimited[keep], starts, np.searchsorted(ends, offsets))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return every word, including its trailing space."""
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.starts), pa.py_buffer(self.data)
        )

    def phrases(self, indices: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        """Return the ``lengths[i]`` words starting at each word ``indices[i]``, joined by single spaces."""
        data = self.data.tobytes()
        starts = self.starts[indices]
        stops = self.starts[indices + lengths] - 1
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def gram_counts(self, size: int) -> np.ndarray:
        """Count the n-grams of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every n-gram of ``size`` words within a text."""
        counts = self.gram_counts(size)
        return concat_ranges(self.bounds[:-1], counts), parent_indices(counts)

    def hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram of ``size`` words starting at each word, stable across batches."""
        prefix_sums, scales = self._prefix_hashes
        hashes = (prefix_sums[size:] - prefix_sums[:-size]) * scales[:-size]
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_MIX_MULTIPLIER)
        return hashes ^ (hashes >> 32)

    def identities(self, size: int) -> np.ndarray:
        """Return a collision-free, batch-local id for the n-gram of ``size`` words starting at each word.

        Prefix doubling derives each n-gram's id from those of two shorter ones (Karp, Miller and Rosenberg, 1972).
        """
        ids = _dictionary_encode(self.strings())
        gram_size = 1
        while gram_size < size:
            step = min(gram_size, size - gram_size)
            ids = _dictionary_encode(pa.array(ids[:-step] << 32 | ids[step:]))
            gram_size = gram_size + step
        return ids

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The polynomial hash of all bytes before each word, and the scale factor that cancels the word's offset."""
        length = len(self.data)
        powers = np.cumprod(np.full(length + 1, _HASH_BASE, np.uint64))
        scales = powers[length - self.starts] * np.uint64(
            pow(_HASH_BASE, -length, 1 << 64)
        )
        powers[:-1] *= self.data
        prefix_sums = np.zeros(len(self.starts), np.uint64)
        np.cumsum(np.add.reduceat(powers[:-1], self.starts[:-1]), out=prefix_sums[1:])
        return prefix_sums, scales


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts, each terminated by a newline, and their offsets. Texts must be non-null."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE_BYTE) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    ascii_kinds = bytes(
        _classify_code_point(code_point) for code_point in range(128)
    ).ljust(256)
    kinds = np.frombuffer(bytearray(data).translate(ascii_kinds), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.int32
    )
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        _classify_code_point(code_point) for code_point in unique_code_points.tolist()
    ]
    kinds[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return kinds


def count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = encode_texts(texts)
    is_space = is_whitespace(data)
    return np.diff(
        np.searchsorted(np.flatnonzero(is_space[1:] & ~is_space[:-1]), offsets)
    )


def split_words_with_whitespace(text: str) -> list[str]:
    """Split a text into words, keeping each word's trailing whitespace."""
    return _WORD_WITH_WHITESPACE_PATTERN.findall(text)


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    return (
        SPACE
        if chr(code_point) in WHITESPACE
        else UPPER if category == "Lu" else _KIND_OF_CATEGORY[category[0]]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
