"""NumPy helpers for ragged arrays: variable-length runs of values stored in one flat array."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into one concatenated array of integers."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(values, offsets[non_empty_runs])
    return sums


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > stops[:-1]
    return starts[is_range_start], stops[np.roll(is_range_start, -1)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
