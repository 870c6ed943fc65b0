"""Tokenize a batch of texts without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staywatch.llm.arrays import expand_ranges, lengths_to_offsets

SPACE = 0x20
HASH_SEED = 42
# Fibonacci hashing constant (odd, 2^64 divided by the golden ratio); spreads small values across all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(separator_pattern: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


SPLIT_ON_WHITESPACE = build_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
LOWERCASE_SPLIT_ON_WHITESPACE = build_translation_table(
    rb"[\x20\x09-\x0D]", fold_case=True
)
LOWERCASE_SPLIT_ON_PUNCTUATION = build_translation_table(
    rb"[^0-9A-Za-z\x80-\xFF]", fold_case=True
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively. A null text has no words.

    ``joined[offsets[i]:offsets[i + 1]]`` is word ``i`` plus one trailing space. Text ``t`` contains the
    words from ``bounds[t]`` up to but excluding ``bounds[t + 1]``.
    """

    joined: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
        )
        keep_mask = data != SPACE
        boundaries = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
        starts, stops = boundaries[::2], boundaries[1::2]
        keep_mask[stops] = True
        text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        return cls(
            data[keep_mask].tobytes(),
            lengths_to_offsets(stops - starts + 1),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, including trailing spaces, and each word's index into that vocabulary."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.joined)]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(self.offsets) - 1, buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def windows(
        self, length: int, short_texts_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and stop of every ``length``-word n-gram within a text, and per-text offsets into them."""
        lengths = (
            np.clip(self.counts, 1, length)
            if short_texts_whole
            else np.full(len(self.counts), length)
        )
        ngram_counts = np.maximum(self.counts - lengths + 1, 0)
        starts = expand_ranges(self.bounds[:-1], self.bounds[:-1] + ngram_counts)
        return (
            starts,
            starts + np.repeat(lengths, ngram_counts),
            lengths_to_offsets(ngram_counts),
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words of each non-empty range, joined by single spaces."""
        joined = self.joined
        return (
            joined[start:stop]
            for start, stop in zip(
                memoryview(self.offsets[starts]), memoryview(self.offsets[stops] - 1)
            )
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the unsigned XXH64 hash of each phrase from :meth:`phrases`."""
        digests = map(
            xxhash.xxh64_intdigest, self.phrases(starts, stops), repeat(HASH_SEED)
        )
        return np.fromiter(digests, np.uint64, len(starts))


def lowercase_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of a :meth:`Words.vocabulary` and each word's offset into them."""
    word_list = pa.LargeListArray.from_arrays(
        [0, len(vocabulary)], vocabulary.cast(pa.large_binary())
    )
    text = (
        pc.binary_join(word_list, pa.scalar(b"", pa.large_binary()))[0]
        .as_py()
        .decode(errors="replace")
    )
    code_points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    return code_points, np.concatenate([[0], np.flatnonzero(code_points == SPACE) + 1])
