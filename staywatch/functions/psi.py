"""The arithmetic of the Population Stability Index (PSI), on columns and on arrays of counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, ln, when

from staywatch.functions.literals import double_sql, quoted
from staywatch.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The gate's settings: bins per histogram, the stand-in for a share of zero, and the alarm level.
DEFAULT_BINS = 10
ZERO_PROPORTION_EPSILON = 0.0001
DRIFT_THRESHOLD = 0.1


def inner_edges(lo: float, hi: float, bins: int = DEFAULT_BINS) -> list[float]:
    """The edges between equal-width bins, bit for bit those of :func:`equal_width_bin`."""
    return [lo + (hi - lo) * i / bins for i in range(1, bins)]


def equal_width_bin(value: str, bins: int = DEFAULT_BINS) -> Column:
    """The right-closed bin, from 1, of ``value`` between the row's ``lo`` and ``hi`` columns."""
    return _bin_index(value, [f"lo + (hi - lo) * {i} / {bins}" for i in range(1, bins)])


def bin_by_edges(value: str, edges: Sequence[float]) -> Column:
    """The right-closed bin, from 1, of ``value`` among fixed edges; the outer bins are open-ended."""
    return _bin_index(value, [double_sql(edge) for edge in edges])


def _bin_index(value: str, edges: Sequence[str]) -> Column:
    # ``width_bucket`` is left-closed and would move every value on an edge up one bin.
    return expr(
        " + ".join(["1", *(f"int({quoted(value)} > {edge})" for edge in edges)])
    )


def count_per_bin(bins: int = DEFAULT_BINS, condition: str = "true") -> Column:
    """Aggregate the ``bin_no`` column into an array of counts, empty bins included."""
    counts = ", ".join(
        f"count_if(bin_no = {i} AND {condition})" for i in range(1, bins + 1)
    )
    return expr(f"array({counts})")


def sum_counts(counts: str) -> Column:
    """The sum of an array of counts."""
    return expr(f"aggregate({quoted(counts)}, 0L, (total, n) -> total + n)")


def smoothed_proportion(count: Column, total: Column) -> Column:
    """``count / total``; only an exact zero is replaced, smaller shares stay. Null without rows."""
    return when(count > 0, count / total).when(total > 0, ZERO_PROPORTION_EPSILON)


def psi_term(baseline_share: Column, candidate_share: Column) -> Column:
    """One bin's part of the index."""
    return (baseline_share - candidate_share) * ln(baseline_share / candidate_share)


def is_drifted(psi: Column, threshold: float = DRIFT_THRESHOLD) -> Column:
    """True only for an index strictly above the threshold."""
    return coalesce(psi > threshold, lit(False))


def psi_from_counts(baseline: np.ndarray, candidate: np.ndarray) -> np.ndarray:
    """The index of non-empty histograms whose bins run along the last axis."""
    p, q = (
        np.where(
            counts > 0,
            counts / counts.sum(axis=-1, keepdims=True),
            ZERO_PROPORTION_EPSILON,
        )
        for counts in (baseline, candidate)
    )
    return ((p - q) * np.log(p / q)).sum(axis=-1)
