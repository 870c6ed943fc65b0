"""Language-agnostic text statistics that distinguish prose from lists, all-caps text, symbols and repetition."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staywatch.llm.arrays import offsets_to_run_ids
from staywatch.llm.words import LOWERCASE_SPLIT_ON_WHITESPACE, Words

# Byte classes, each measured as a fraction of the text's total bytes.
BYTE_CLASSES = {
    "letter_share": rb"[A-Za-z\x80-\xFF]",
    "upper_case_share": rb"[A-Z]",
    "digit_share": rb"[0-9]",
    "space_share": rb"\s",
    "full_stop_share": rb"[.]",
    "comma_share": rb"[,;:]",
    "exclamation_share": rb"[!?]",
    "symbol_share": rb"[^A-Za-z0-9\x80-\xFF\s.,;:!?]",
}
WORD_STATISTICS = (
    "word_count",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
)
LINE_STATISTICS = (
    "line_count",
    "mean_line_bytes",
    "repeated_line_share",
    "repeated_line_byte_share",
    "closed_line_share",
)
STATISTICS = (*BYTE_CLASSES, *WORD_STATISTICS, *LINE_STATISTICS)
SHORT_WORD_BYTES = 3


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute one array per metric in ``STATISTICS``. All metrics are zero for null or empty text."""
    texts = texts.fill_null("")
    return [
        *_byte_class_fractions(texts),
        *_word_statistics(texts),
        *_line_statistics(texts),
    ]


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    class_membership = np.zeros((256, len(BYTE_CLASSES)))
    for class_index, pattern in enumerate(BYTE_CLASSES.values()):
        class_membership[
            list(b"".join(re.findall(pattern, bytes(range(256))))), class_index
        ] = 1
    encoded = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    return (byte_counts @ class_membership).T / np.maximum(byte_counts.sum(axis=1), 1)


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words.split(texts, LOWERCASE_SPLIT_ON_WHITESPACE)
    _, word_ids = words.vocabulary()
    rows = offsets_to_run_ids(words.bounds)
    lengths = np.diff(words.offsets) - 1
    distinct_rows, _, counts = _value_counts_per_row(rows, word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, distinct_rows, counts)
    is_consecutive_duplicate = (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    totals = [
        np.bincount(rows, lengths, len(texts)),
        np.bincount(rows, lengths <= SHORT_WORD_BYTES, len(texts)),
        np.bincount(distinct_rows, minlength=len(texts)),
        top_word_counts,
        np.bincount(rows[1:], is_consecutive_duplicate, len(texts)),
    ]
    return [
        words.counts.astype(float),
        *(total / np.maximum(words.counts, 1) for total in totals),
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonempty = pc.not_equal(lines, "")
    rows = pc.list_parent_indices(line_lists).filter(is_nonempty).to_numpy()
    lines = lines.filter(is_nonempty).dictionary_encode()
    line_ids = lines.indices.to_numpy()
    lengths = pc.binary_length(lines.dictionary).to_numpy()
    last_bytes = pc.binary_slice(lines.dictionary.cast(pa.binary()), -1)
    has_end_punctuation = pc.is_in(
        last_bytes, pa.array([b".", b"!", b"?", b'"'])
    ).to_numpy(zero_copy_only=False)
    distinct_rows, distinct_ids, counts = _value_counts_per_row(rows, line_ids)
    n_lines = np.bincount(rows, minlength=len(texts))
    n_bytes = np.bincount(rows, lengths[line_ids], len(texts))
    return [
        n_lines.astype(float),
        n_bytes / np.maximum(n_lines, 1),
        np.bincount(distinct_rows, counts - 1, len(texts)) / np.maximum(n_lines, 1),
        np.bincount(distinct_rows, (counts - 1) * lengths[distinct_ids], len(texts))
        / np.maximum(n_bytes, 1),
        np.bincount(rows, has_end_punctuation[line_ids], len(texts))
        / np.maximum(n_lines, 1),
    ]


def _value_counts_per_row(
    rows: np.ndarray, value_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, value ID and count of each distinct (row, value) pair."""
    pairs, counts = np.unique(rows << 32 | value_ids, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts
