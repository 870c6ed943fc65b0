"""A vectorized FM-index (Ferragina and Manzini, 2000) over the word IDs of one shard."""

from __future__ import annotations

import numpy as np

from staywatch.llm.arrays import lengths_to_offsets, is_run_start

SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique and the smallest.

    Uses prefix doubling: each iteration doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied, prefix_len = np.arange(size), 1
    rank_bits = max(size, int(ranks.max())).bit_length()
    while len(tied):
        suffixes = suffix_array[tied]
        keys, order = _sort_with_indices(
            (ranks[suffixes] << rank_bits)
            | ranks.take(suffixes + prefix_len, mode="clip"),
            2 * rank_bits,
        )
        suffix_array[tied] = suffixes = suffixes[order]
        is_first = is_run_start(keys)
        ranks[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied.compress(~(is_first & np.append(is_first[1:], True)))
        prefix_len = 2 * prefix_len
    return suffix_array


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Packing indices into spare bits is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    return packed >> index_bits, packed & (2**index_bits - 1)


class WaveletLevel:
    """One level of a wavelet tree: a bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self._zeros = len(bits) - self._ones_before[-1]

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next level, following the child selected by its bit."""
        preceding_bits = self._blocks[positions >> 6] & (
            (1 << (positions & 63).astype(np.uint64)) - 1
        )
        num_ones = self._ones_before[positions >> 6] + np.bitwise_count(preceding_bits)
        return np.where(bits, self._zeros + num_ones, positions - num_ones)


class WaveletTree:
    """A balanced, pointerless wavelet tree: on each level, all left children precede all right children.

    It branches on the least significant bit first, so the leaves are sorted by symbol. Descending from
    position ``i`` with symbol ``c`` therefore yields (count of symbols smaller than ``c``) + (rank of ``c``
    before ``i``), which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for depth in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << depth)) != 0
            self._levels.append(WaveletLevel(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for ``symbols``, defaulting to the symbols stored at ``positions``."""
        for depth, level in enumerate(self._levels):
            positions = level.descend(
                positions,
                level.bits_at(positions) if symbols is None else symbols >> depth & 1,
            )
        return positions


class FmIndex:
    """Phrase index over a sequence of positive integers. Stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffix_array - 1])
        self._sampled_rows = np.flatnonzero(suffix_array % SAMPLE_INTERVAL == 0)
        self._sampled_positions = suffix_array[self._sampled_rows]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for all phrases ``symbols[start:stop]`` at once.

        Returns two arrays: the inclusive start and exclusive end of the suffix array range that matches
        each phrase. They are equal for a phrase that does not occur.
        """
        ranges = np.tile([[0], [self._size]], len(starts))
        cursors = stops.copy()
        active = np.arange(len(starts))
        while len(
            active := active[
                (cursors[active] > starts[active])
                & (ranges[0, active] < ranges[1, active])
            ]
        ):
            cursors[active] -= 1
            ranges[:, active] = self._transform.sorted_rank(
                ranges[:, active], symbols[cursors[active]]
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the sequence position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sample_indices = np.searchsorted(self._sampled_rows, rows).clip(
                max=len(self._sampled_rows) - 1
            )
            found = self._sampled_rows[sample_indices] == rows
            positions[pending[found]] = (
                self._sampled_positions[sample_indices[found]] + steps
            )
            rows = self._transform.sorted_rank(rows[~found])
            pending = pending[~found]
            steps = steps + 1
        return positions
