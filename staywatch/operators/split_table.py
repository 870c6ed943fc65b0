"""Training data preparation: fit an encoder on a snapshot, encode it and split it into train and test sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from staywatch.functions.draws import DEFAULT_SEED
from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.encoding import Encoder, fit_encoder
from staywatch.operators.split import TEST_FRACTION, ExactSplit, exact_split
from staywatch.session import run_concurrently


@dataclass(frozen=True)
class SplitTable:
    """A dataset whose ``rows`` hold the key, ``split``, and the features and label encoded by ``encoder``.

    When stored as Parquet partitioned by ``split``, a split's features or labels can be read without a full scan.
    """

    rows: DataFrame
    encoder: Encoder
    split: ExactSplit

    @property
    def layout(self) -> RecordLayout:
        return self.encoder.layout

    def features(self, split_name: str) -> DataFrame:
        return self._side(split_name).select(self.layout.key, *self.layout.features)

    def labels(self, split_name: str) -> DataFrame:
        return self._side(split_name).select(self.layout.key, self.layout.label)

    def examples(self, split_name: str) -> DataFrame:
        """Return the key, features and ``churned`` flag of the split's usable rows."""
        layout = self.layout
        usable_df = self._side(split_name).filter(self._flaw().isNull())
        return usable_df.select(
            layout.key,
            *layout.features,
            self._has_label(layout.churned).alias("churned"),
        )

    def unusable(self) -> DataFrame:
        """Return the key, split and ``reason`` of each row excluded by :meth:`examples`."""
        return self.rows.select(
            self.layout.key, "split", self._flaw().alias("reason")
        ).dropna(subset="reason")

    def _side(self, split_name: str) -> DataFrame:
        return self.rows.filter(col("split") == split_name)

    def _has_label(self, label: str) -> Column:
        return col(self.layout.label) == self.encoder.categories[
            self.layout.label
        ].code_of(label)

    def _flaw(self) -> Column:
        layout = self.layout
        return (
            when(~layout.is_complete(), "incomplete")
            .when(
                ~(self._has_label(layout.churned) | self._has_label(layout.stayed)),
                "unlabelled",
            )
            .when(isnull(layout.total), "no_total_in_table")
        )


def encode_and_split(
    records: DataFrame,
    layout: RecordLayout = SUBSCRIBER,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> SplitTable:
    """Fit the encoder and compute the split. Evaluating the returned rows takes a single pass over ``records``."""
    encoder, split = run_concurrently(
        records.sparkSession,
        lambda: fit_encoder(records, layout),
        lambda: exact_split(records, layout.key, test_share, seed),
    )
    return SplitTable(
        encoder.transform(records, layout.key, split.column()), encoder, split
    )
