"""Reproducible random perturbation of DataFrame values, used to test a model and its drift monitor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from staywatch.errors import LayoutError
from staywatch.functions.draws import DEFAULT_SEED, FastRandom, PortableRandom
from staywatch.functions.literals import array_literal
from staywatch.functions.numbers import cast_to_double, round_to_cents
from staywatch.operators.categories import fit_categories_and_means, text_columns

# Noise scales: a fraction of the column mean for fractional columns, and an absolute amount for integer columns.
FRACTIONAL_SCALE = 0.1
INTEGER_SCALE = 10

_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class Perturbation:
    """Settings that control which columns are perturbed and by how much.

    Each cell is selected with probability ``chance``. Selected cells in the ``fractional`` and ``whole``
    columns get uniform noise between ``bias - 1`` and ``bias + 1`` before scaling, and the result is never
    negative or null. Selected cells in other string columns are resampled from the column's distinct values.
    Columns in ``exclude`` are skipped. ``portable`` random draws can be reproduced outside Spark but are
    several times more expensive.
    """

    chance: float = 0.3
    bias: float = 0.0
    seed: int = DEFAULT_SEED
    fractional: Sequence[str] = ("monthly_charges", "total_charges")
    whole: Sequence[str] = ("tenure",)
    exclude: Sequence[str] = ()
    portable: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.chance <= 1:
            raise ValueError(f"chance must lie between 0 and 1, not {self.chance}")


def uniform_to_noise(uniform: Column, bias: Column | float) -> Column:
    """Rescale a uniform draw from [0, 1) to [``bias - 1``, ``bias + 1``)."""
    return (bias - 1) + 2 * uniform


def apply_integer_step(value: Column, step: Column) -> Column:
    """Add ``step``, truncated toward zero, and clamp to the non-negative int range. Nulls become 0."""
    return least(greatest(value + step.cast("long"), lit(0)), lit(_MAX_INT)).cast("int")


class Perturber:
    """Applies a :class:`Perturbation` using the column means and distinct values fitted on a DataFrame."""

    def __init__(
        self, rows: DataFrame, key: str, perturbation: Perturbation = Perturbation()
    ) -> None:
        self._settings = perturbation
        self._draws = (PortableRandom if perturbation.portable else FastRandom)(
            key, perturbation.seed
        )
        fractional_cols, self._whole = (
            [name for name in names if name not in perturbation.exclude]
            for names in (perturbation.fractional, perturbation.whole)
        )
        if missing_cols := [
            name
            for name in (*fractional_cols, *self._whole)
            if name not in rows.columns
        ]:
            raise LayoutError(
                f"there is no column named {', '.join(missing_cols)} to disturb"
            )
        categorical_cols = text_columns(
            rows, excluding=[key, *fractional_cols, *self._whole, *perturbation.exclude]
        )
        self._categories, means = fit_categories_and_means(
            rows,
            categorical_cols,
            [cast_to_double(rows, name) for name in fractional_cols],
        )
        self._means = dict(zip(fractional_cols, means))

    @property
    def columns(self) -> list[str]:
        return [*self._categories, *self._whole, *self._means]

    def apply(self, rows: DataFrame, in_key_order: bool = False) -> DataFrame:
        """Return the same rows and columns with perturbed values. Fractional columns are cast to double.

        If a column has too many distinct values to broadcast, only its selected rows are shuffled for the join.
        With ``in_key_order``, the result is sorted by key. Resampling makes rare long strings as frequent as
        any other value, so rows are range-partitioned before the remaining columns are perturbed.
        """
        shuffle_cols = [
            name
            for name, categories in self._categories.items()
            if categories.needs_shuffle
        ]
        other_cols = [name for name in self.columns if name not in shuffle_cols]
        if shuffle_cols:
            is_selected = reduce(
                or_,
                (
                    self._draws.happens(f"{name}|gate", self._settings.chance)
                    for name in shuffle_cols
                ),
            )
            is_selected = is_selected.eqNullSafe(True)
            rows = self._disturb(rows.filter(is_selected), shuffle_cols).unionByName(
                rows.filter(~is_selected)
            )
        if not in_key_order:
            return self._disturb(rows, other_cols)
        return self._disturb(
            rows.repartitionByRange(self._draws.key), other_cols
        ).sortWithinPartitions(self._draws.key)

    def _disturb(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        output_cols = rows.columns
        fractional_cols, integer_cols = (
            [name for name in names if name in columns]
            for names in (self._means, self._whole)
        )
        numeric_exprs = {
            name: cast_to_double(rows, name)
            for name in [*fractional_cols, *integer_cols]
        }
        rows = rows.withColumns({**numeric_exprs, "_draws": self._cell_draws(columns)})
        # Project the replacement values first so that each expression appears only once in the generated code.
        replacements = {
            name: self._proposal(name, get("_draws", index))
            for index, name in enumerate(columns)
        }
        rows = rows.withColumns(
            {
                f"_proposed_{name}": replacement
                for name, replacement in replacements.items()
            }
        )
        perturbed_exprs = {
            name: coalesce(round_to_cents(col(f"_proposed_{name}")), name)
            for name in fractional_cols
        }
        perturbed_exprs |= {
            name: coalesce(f"_proposed_{name}", col(name).try_cast("int"))
            for name in integer_cols
        }
        for name, categories in self._categories.items():
            if name not in columns:
                continue
            # Give unselected cells salted codes that match no category; null join keys would skew the join.
            unmatched_code = -pmod(xxhash64(self._draws.key), lit(_MAX_INT))
            rows, resampled = categories.decode(
                rows, coalesce(f"_proposed_{name}", unmatched_code), f"_redrawn_{name}"
            )
            perturbed_exprs[name] = coalesce(resampled, name)
        return rows.withColumns(perturbed_exprs).select(*output_cols)

    def _proposal(self, name: str, draw: Column) -> Column:
        """Return a cell's replacement number or category code, or null if the cell is not selected."""
        if categories := self._categories.get(name):
            return floor(draw * (categories.size - categories.has_null)) + (
                categories.has_null + 1
            )
        noise = uniform_to_noise(draw, self._settings.bias)
        if name in self._whole:
            return when(
                draw.isNotNull(), apply_integer_step(col(name), noise * INTEGER_SCALE)
            )
        noisy_value = col(name) + noise * FRACTIONAL_SCALE * lit(self._means[name])
        return when(draw.isNotNull(), greatest(noisy_value, lit(0.0)))

    def _cell_draws(self, columns: Sequence[str]) -> Column:
        """Return an array with one uniform draw per perturbed column, with nulls for unselected cells."""
        random_streams = [
            {
                "gate": f"{name}|gate",
                "use": f"{name}|{'choice' if name in self._categories else 'noise'}",
            }
            for name in columns
        ]
        rng = self._draws
        probability = self._settings.chance
        return transform(
            array_literal(random_streams, "struct<gate string, use string>"),
            lambda streams: when(
                rng.happens(streams["gate"], probability), rng.uniform(streams["use"])
            ),
        )


def perturb(
    rows: DataFrame,
    key: str,
    perturbation: Perturbation = Perturbation(),
    in_key_order: bool = False,
) -> DataFrame:
    """Return a perturbed copy of ``rows``, using its own column means and distinct values."""
    return Perturber(rows, key, perturbation).apply(rows, in_key_order)
