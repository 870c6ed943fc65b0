"""Deterministic pseudorandom values derived from a seed, a salt and the row key.

Unlike ``rand()``, the values are stable across task retries, repartitioning and changes in row order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 42

_HASH_RANGE = 2.0**52


@dataclass(frozen=True)
class PortableRandom:
    """Generates values from the MD5 hash of '<seed>|<salt>|<key>', so they are reproducible outside Spark."""

    key: str
    seed: int = DEFAULT_SEED

    def digest(self, salt: str | Column) -> Column:
        return md5(
            concat(
                lit(f"{self.seed}|"), lit(salt), lit("|"), col(self.key).cast("string")
            )
        )

    def uniform(self, salt: str | Column) -> Column:
        """Return a uniform value in [0, 1) derived from the first 13 hex digits of the digest."""
        return (
            conv(substring(self.digest(salt), 1, 13), 16, 10).cast("long") / _HASH_RANGE
        )

    def happens(self, salt: str | Column, probability: float) -> Column:
        """Evaluate ``uniform(salt) < probability`` directly on the hex digest, skipping the numeric conversion."""
        return (
            lit(True)
            if probability >= 1
            else self.digest(salt) < f"{math.ceil(probability * _HASH_RANGE):013x}"
        )


@dataclass(frozen=True)
class FastRandom:
    """A much faster generator based on xxhash64, for results that only need to be reproducible in Spark."""

    key: str
    seed: int = DEFAULT_SEED

    def uniform(self, salt: str | Column) -> Column:
        hash_value = xxhash64(
            lit(str(self.seed)), lit(salt), col(self.key).cast("long")
        )
        return shiftrightunsigned(hash_value, 12) / _HASH_RANGE

    def happens(self, salt: str | Column, probability: float) -> Column:
        return self.uniform(salt) < probability


def fold_number(key_col: str, seed: int, num_folds: int) -> Column:
    """Return the row's cross-validation fold, from 1 to ``num_folds``."""
    return (FastRandom(key_col, seed).uniform("fold") * num_folds).cast("int") + 1
