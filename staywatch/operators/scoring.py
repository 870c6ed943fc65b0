"""The churn model, applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, when

from staywatch.functions.literals import double_sql, quoted
from staywatch.layout import RecordLayout
from staywatch.operators.encoding import Encoder


@dataclass(frozen=True)
class LinearFunction:
    """An intercept and one weight per encoded feature."""

    intercept: float
    weights: Mapping[str, float]

    def margin(self, prefix: str = "") -> Column:
        """The value on the columns ``<prefix><feature>``, added in feature order; null if one is null."""
        terms = [
            f"{double_sql(weight)} * {quoted(prefix + name)}"
            for name, weight in self.weights.items()
        ]
        return expr(" + ".join([double_sql(self.intercept), *terms]))


def margin_by_slot(
    functions: Sequence[LinearFunction], slot: str, prefix: str = ""
) -> Column:
    """Each row's margin under the function whose index its ``slot`` column holds; null for a null slot."""

    def own(values: Iterable[float]) -> str:
        return f"get(array({', '.join(map(double_sql, values))}), {quoted(slot)})"

    features = functions[0].weights if functions else ()
    terms = [
        f"{own(function.weights[name] for function in functions)} * {quoted(prefix + name)}"
        for name in features
    ]
    return expr(
        " + ".join([own(function.intercept for function in functions), *terms])
    ).cast("double")


@dataclass(frozen=True)
class Sigmoid:
    """Turns a margin into the probability that the customer stays."""

    a: float
    b: float

    def p_stay(self, margin: Column) -> Column:
        return stay_probability(margin, lit(self.a), lit(self.b))


def stay_probability(margin: Column, a: Column, b: Column) -> Column:
    """The sigmoid's formula, for parameters that may differ from row to row."""
    return 1.0 / (1.0 + exp(a * margin + b))


def predicted_label(margin: Column, layout: RecordLayout) -> Column:
    """The class that the margin's sign stands for; null without a margin."""
    return when(margin > 0, layout.churned).when(margin.isNotNull(), layout.stayed)


@dataclass(frozen=True)
class ChurnModel:
    """All that is needed to score a raw record. ``version`` and ``registered_at`` come with registration."""

    encoder: Encoder
    linear: LinearFunction
    sigmoid: Sigmoid
    run_id: str
    version: int | None = None
    registered_at: datetime | None = None

    @property
    def layout(self) -> RecordLayout:
        return self.encoder.layout

    def version_column(self, name: str = "model_version") -> Column:
        return lit(self.version).cast("long").alias(name)

    def with_margin(self, rows: DataFrame, name: str = "margin") -> DataFrame:
        """Add the margin under the model's own encoding to raw records; null for incomplete ones."""
        joined, encoded = self.encoder.expressions(rows)
        widened = joined.select(
            *rows.columns,
            *(value.alias(f"_x_{feature}") for feature, value in encoded.items()),
        )
        return widened.select(*rows.columns, self.linear.margin("_x_").alias(name))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``margin``, ``prediction`` and ``p_stay`` to raw records; all null for incomplete ones."""
        return self._interpret(self.with_margin(rows))

    def score_complete(self, rows: DataFrame) -> DataFrame:
        """Score the raw records that have a score, and leave out the others."""
        return self.score(rows.filter(self.layout.is_complete()))

    def score_usable(self, rows: DataFrame) -> DataFrame:
        """Score the complete, labelled records, and add their true class as the flag ``churned``."""
        return self.score(filter_usable_records(rows, self.layout))

    def score_encoded(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`score`, for features that are numbers already, whichever encoding made them."""
        return self._interpret(rows.withColumn("margin", self.linear.margin()))

    def _interpret(self, rows: DataFrame) -> DataFrame:
        margin = col("margin")
        return rows.withColumns(
            {
                "prediction": predicted_label(margin, self.layout),
                "p_stay": self.sigmoid.p_stay(margin),
            }
        )


def filter_usable_records(rows: DataFrame, layout: RecordLayout) -> DataFrame:
    """The complete, labelled records, with their true class as the flag ``churned``."""
    return rows.filter(layout.is_usable()).withColumn("churned", layout.is_churner())
