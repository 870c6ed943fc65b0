"""Score records with multiple model versions in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, get, lit, when

from staywatch.errors import LayoutError
from staywatch.functions.literals import array_literal, quoted
from staywatch.functions.numbers import clean_number, truncate_to_int
from staywatch.layout import SUBSCRIBER
from staywatch.operators.categories import UNSEEN_CODE, Categories, ListedCategories
from staywatch.operators.lookup import left_join_lookup, union_all
from staywatch.operators.scoring import (
    ChurnModel,
    margin_by_slot,
    predicted_label,
    stay_probability,
    filter_usable_records,
)

MAX_LITERAL_CODES = 500_000

# Column holding the panel index of the model version that scores each row.
_SLOT = "_slot"


class _ArrayCodeLookup:
    """Looks up a feature's per-version codes by mapping its index in the merged categories through an array literal."""

    def __init__(
        self, versions: Sequence[ListedCategories], merged_categories: ListedCategories
    ) -> None:
        self._pooled = merged_categories
        self._translation = [
            code
            for categories in versions
            for code in (
                UNSEEN_CODE,
                *map(categories.code_of, merged_categories.values),
            )
        ]

    def look_up(self, df: DataFrame, feature: str) -> tuple[DataFrame, Column]:
        return self._pooled.encode(df, feature, f"_code_{feature}")

    def own_code(self, lookup_result: Column) -> Column:
        return get(
            array_literal(self._translation, "int"),
            col(_SLOT) * (self._pooled.size + 1) + lookup_result,
        )


class _TableCodeLookup:
    """Looks up codes for a feature of any cardinality by joining a table that maps each value to per-version codes."""

    def __init__(self, versions: Sequence[Categories]) -> None:
        self._versions = versions

    def look_up(self, df: DataFrame, feature: str) -> tuple[DataFrame, Column]:
        slots = range(len(self._versions))
        entries_df = union_all(
            self._versions[slot].as_table(df.sparkSession).withColumn("slot", lit(slot))
            for slot in slots
        )
        codes = array(
            *(F.max(when(col("slot") == slot, col("code"))) for slot in slots)
        )
        lookup_df = entries_df.groupBy(col("category").alias(feature)).agg(
            codes.alias(f"_codes_{feature}")
        )
        return left_join_lookup(df, lookup_df, [feature]), col(f"_codes_{feature}")

    def own_code(self, lookup_result: Column) -> Column:
        return coalesce(get(lookup_result, _SLOT), lit(UNSEEN_CODE))


def _build_code_lookup(
    versions: Sequence[Categories],
) -> _ArrayCodeLookup | _TableCodeLookup:
    if all(isinstance(categories, ListedCategories) for categories in versions):
        merged_categories = ListedCategories(
            tuple(
                dict.fromkeys(
                    value for categories in versions for value in categories.values
                )
            )
        )
        if merged_categories.size * len(versions) <= MAX_LITERAL_CODES:
            return _ArrayCodeLookup(versions, merged_categories)
    return _TableCodeLookup(versions)


class ModelPanel:
    """Registered versions of one model, each with its own encoder.

    Categorical features are looked up once for all versions, and model weights are read from array
    literals, so additional versions need no extra scans or joins.
    """

    def __init__(self, models: Iterable[ChurnModel]) -> None:
        self.models = sorted(models, key=lambda model: model.version)
        self.layout = self.models[-1].layout if self.models else SUBSCRIBER
        if (
            len(
                {
                    (*model.layout.features, *model.layout.text_features)
                    for model in self.models
                }
            )
            > 1
        ):
            raise LayoutError(
                "versions with different features cannot be scored together"
            )
        self._codes = {
            name: _build_code_lookup(
                [model.encoder.categories[name] for model in self.models]
            )
            for name in self.layout.text_features
        }

    def score_each(
        self, df: DataFrame, keep: Sequence[str] = (), distinct: bool = False
    ) -> DataFrame:
        """Return one row per record and version, with ``keep``, model_version, margin, prediction and p_stay.

        With ``distinct``, records are deduplicated before being exploded across versions.
        """
        encoded_df = self._encode_once(df, keep)
        return self._score_slot(
            self._in_every_slot(encoded_df.distinct() if distinct else encoded_df), keep
        )

    def score_usable(
        self, df: DataFrame, keep: Sequence[str] = (), distinct: bool = False
    ) -> DataFrame:
        """Run :meth:`score_each` on the complete, labelled records, including the true label as ``churned``."""
        return self.score_each(
            filter_usable_records(df, self.layout), [*keep, "churned"], distinct
        )

    def score_each_encoded(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`score_each`, but for features that are already encoded."""
        return self._apply_weights(self._in_every_slot(df), "", keep)

    def score_as_of(
        self, df: DataFrame, timestamp_col: str, keep: Sequence[str]
    ) -> DataFrame:
        """Score each record with the highest version registered as of ``timestamp_col``; nulls if there was none."""
        candidate_slots = [
            f"if({quoted(timestamp_col)} >= timestamp_ntz'{model.registered_at}', {slot}, NULL)"
            for slot, model in enumerate(self.models)
        ]
        slot = F.expr(
            f"coalesce({', '.join([*reversed(candidate_slots), 'int(NULL)'])})"
        )
        return self._score_slot(
            self._encode_once(df.withColumn(_SLOT, slot), [*keep, _SLOT]), keep
        )

    def _in_every_slot(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _SLOT, explode(array_literal(range(len(self.models)), "int"))
        )

    def _encode_once(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Apply the encoding steps shared by all versions."""
        layout = self.layout
        shared_cols = {
            name: clean_number(df, name) for name in layout.required_features
        }
        shared_cols[layout.total] = truncate_to_int(df, layout.total)
        for name, lookup in self._codes.items():
            df, shared_cols[name] = lookup.look_up(df, name)
        return df.select(
            *keep, *(expr.alias(f"_x_{name}") for name, expr in shared_cols.items())
        )

    def _score_slot(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        per_version_cols = {
            f"_x_{name}": lookup.own_code(col(f"_x_{name}"))
            for name, lookup in self._codes.items()
        }
        total_col = f"_x_{self.layout.total}"
        per_version_cols[total_col] = coalesce(
            total_col, self._by_slot(lambda model: model.encoder.total_fill, "int")
        )
        return self._apply_weights(
            encoded_df.withColumns(per_version_cols), "_x_", keep
        )

    def _apply_weights(
        self, df: DataFrame, prefix: str, keep: Sequence[str]
    ) -> DataFrame:
        margin = margin_by_slot([model.linear for model in self.models], _SLOT, prefix)
        a = self._by_slot(lambda model: model.sigmoid.a)
        b = self._by_slot(lambda model: model.sigmoid.b)
        return df.select(*keep, _SLOT, margin.alias("margin")).select(
            *keep,
            self._by_slot(lambda model: model.version, "bigint").alias("model_version"),
            "margin",
            predicted_label(col("margin"), self.layout).alias("prediction"),
            stay_probability(col("margin"), a, b).alias("p_stay"),
        )

    def _by_slot(
        self, getter: Callable[[ChurnModel], float | None], dtype: str = "double"
    ) -> Column:
        return get(
            array_literal([getter(model) for model in self.models], dtype), _SLOT
        )
