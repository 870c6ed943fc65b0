"""Deterministic train/test splits that avoid sorting or shuffling the full table."""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    conv,
    count,
    lit,
    log2,
    signum,
    struct,
    substring,
    when,
)

from staywatch.functions.draws import DEFAULT_SEED, FastRandom, PortableRandom

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2

SORTED_DIGESTS = 20_000
DIGITS_PER_PASS = 3
BANDS_PER_DOUBLING = 256
LEADING_DIGITS = 13


@dataclass(frozen=True)
class ExactSplit:
    """Assigns a row to the test set if its (digest, key) is at or below the cutoff (``last_digest``, ``last_key``)."""

    key: str
    seed: int
    last_digest: str = ""
    last_key: int = 0

    def column(self) -> Column:
        """Return the ``split`` column. It reads only the key, so it applies to any table derived from the original."""
        cutoff = struct(
            lit(self.last_digest).alias("digest"),
            lit(self.last_key).cast("long").alias("key"),
        )
        return _side(struct(*_digest_and_key_columns(self.key, self.seed)) <= cutoff)

    def side(self, rows: DataFrame, split_name: str) -> DataFrame:
        """Return the rows in the ``TRAIN`` or ``TEST`` split."""
        return rows.filter(self.column() == split_name)


def exact_split(
    rows: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> ExactSplit:
    """Assign exactly ceil(test_share * n) of the n rows to the test set, choosing the smallest key digests."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    return ExactSplit(
        key,
        seed,
        *_find_split_cutoff(
            rows.select(*_digest_and_key_columns(key, seed)), Fraction(str(test_share))
        ),
    )


def _digest_and_key_columns(key: str, seed: int) -> list[Column]:
    return [
        PortableRandom(key, seed).digest("split").alias("digest"),
        col(key).cast("long").alias("key"),
    ]


def _find_split_cutoff(digests_df: DataFrame, test_share: Fraction) -> tuple:
    """Find the cutoff by counting digests per band, inspecting individual rows only if it falls inside a band.

    Digests are uniformly distributed, so the cutoff is near ``test_share``, where the bands are narrowest.
    The band containing it has about sqrt(n) / 1000 rows, so one pass is often enough and two almost always are.
    """
    prefix_value = conv(substring("digest", 1, LEADING_DIGITS), 16, 10).cast("long")
    offset = col("leading") - math.floor(test_share * 16**LEADING_DIGITS)
    band = signum(offset) * ceil(log2(F.abs(offset) + 1) * BANDS_PER_DOUBLING)
    grouped = digests_df.select(prefix_value.alias("leading")).groupBy(
        band.alias("band")
    )
    band_stats = (
        grouped.agg(F.min("leading"), F.max("leading"), count("*"))
        .toArrow()
        .sort_by("band")
    )
    _, band_mins, band_maxes, counts = (
        column.to_pylist() for column in band_stats.columns
    )
    cutoff_rank = math.ceil(test_share * sum(counts))
    cumulative_counts = list(accumulate(counts))
    if cutoff_rank == 0:
        return ()
    index = bisect_left(cumulative_counts, cutoff_rank)
    lower = f"{band_mins[index]:0{LEADING_DIGITS}x}"
    upper = f"{band_maxes[index]:0{LEADING_DIGITS}x}".ljust(32, "f")
    if cumulative_counts[index] == cutoff_rank:
        return upper, 2**63 - 1
    return _find_nth_row(
        digests_df.filter(col("digest").between(lower, upper)),
        counts[index],
        cutoff_rank - cumulative_counts[index] + counts[index],
    )


def _find_nth_row(digests_df: DataFrame, size: int, rank: int) -> tuple:
    """Find the row at 1-based ``rank`` by extending its digest prefix until the matches can be sorted on the driver."""
    prefix = ""
    while size > SORTED_DIGESTS:
        counts = _count_by_prefix(digests_df, prefix)
        if counts[0][0] == prefix:
            raise ValueError(
                f"an exact split needs a unique key, but {size} rows share one"
            )
        for prefix, size in counts:
            if rank <= size:
                break
            rank -= size
    return tuple(
        sorted(digests_df.filter(col("digest").startswith(prefix)).collect())[rank - 1]
    )


def _count_by_prefix(digests_df: DataFrame, prefix: str) -> list[tuple[str, int]]:
    extended_prefix = substring("digest", 1, len(prefix) + DIGITS_PER_PASS)
    return sorted(
        digests_df.filter(col("digest").startswith(prefix))
        .groupBy(extended_prefix)
        .count()
        .collect()
    )


def stable_split(
    key: str, test_share: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a ``split`` column that assigns each row independently of the others, so split sizes are approximate."""
    return _side(FastRandom(key, seed).happens("split", test_share))


def _side(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN).alias("split")
