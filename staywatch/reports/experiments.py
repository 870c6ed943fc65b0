"""Training experiments for tuning and model selection. No models or results are saved or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.calibration import fit_sigmoid
from staywatch.operators.metrics import accuracy
from staywatch.operators.scoring import ChurnModel, filter_usable_records
from staywatch.operators.split import TEST, TRAIN
from staywatch.operators.split_table import SplitTable, encode_and_split
from staywatch.operators.svm import SvmTrainer, TrainingSettings, fit_per_group
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import materialize


class Experiments:
    """Runs experiments on one snapshot, which is encoded and split once, exactly as in a training run."""

    def __init__(
        self,
        records: DataFrame,
        layout: RecordLayout = SUBSCRIBER,
        settings: TrainingSettings = TrainingSettings(),
    ) -> None:
        table = encode_and_split(records, layout)
        self._spark = records.sparkSession
        self._records = records
        self._layout = layout
        self._settings = settings
        self._table = SplitTable(materialize(table.rows), table.encoder, table.split)
        self._examples = self._table.examples(TRAIN)

    def _trainer(self) -> SvmTrainer:
        return SvmTrainer(
            self._examples, self._layout.features, self._layout.key, self._settings
        )

    def out_of_fold_scores(self) -> DataFrame:
        """Return each training row's out-of-fold margin and the calibration sigmoid fitted to those margins."""
        layout = self._layout
        scored_df = self._trainer().cross_validate([self._settings.cost])
        sigmoid = fit_sigmoid(scored_df)
        return scored_df.select(
            layout.key,
            when(col("churned"), layout.churned)
            .otherwise(layout.stayed)
            .alias(layout.label),
            "fold_no",
            "margin",
            lit(sigmoid.a).alias("sigmoid_a"),
            lit(sigmoid.b).alias("sigmoid_b"),
            sigmoid.p_stay(col("margin")).alias("p_stay"),
        )

    def iteration_sweep(
        self, iteration_limits: Sequence[int] = (10, 30, 100)
    ) -> DataFrame:
        """Report the coefficients, objective value and test accuracy for each hard iteration limit."""
        fits = self._trainer().fit_within(iteration_limits)
        margins = {
            f"margin_{index}": fit.linear.margin() for index, fit in enumerate(fits)
        }
        scored_df = self._table.examples(TEST).withColumns(margins)
        test_count, *accuracies = scored_df.agg(
            count("*"), *map(accuracy, margins)
        ).first()
        split_sizes = self._examples.count(), test_count
        rows = [
            (
                limit,
                *split_sizes,
                fit.linear.intercept,
                list(fit.linear.weights.values()),
                fit.objective,
                test_accuracy,
            )
            for limit, fit, test_accuracy in zip(iteration_limits, fits, accuracies)
        ]
        schema = "max_iterations int, training_rows bigint, test_rows bigint, intercept double, weights array<double>"
        return create_local_df(
            self._spark, rows, f"{schema}, objective double, test_accuracy double"
        )

    def cost_search(self, exponents: Sequence[int] = (-2, -1, 0, 1)) -> DataFrame:
        """Cross-validate each cost 10^exponent and mark the most accurate as ``chosen``; ties go to the lower cost."""
        scored_df = self._trainer().cross_validate(
            [10.0**exponent for exponent in exponents]
        )
        metrics = scored_df.groupBy("cost_no").agg(count("*"), accuracy()).collect()
        results = sorted(
            (exponents[cost_no], row_count, cv_accuracy)
            for cost_no, row_count, cv_accuracy in metrics
        )
        best = max(results, key=lambda result: result[-1])
        rows = [(*result, result is best) for result in results]
        return create_local_df(
            self._spark,
            rows,
            "cost_exponent int, row_count bigint, cv_accuracy double, chosen boolean",
        )

    def fit_per_segment(
        self, segment_col: str = "market", min_rows: int = 30
    ) -> DataFrame:
        """Fit a separate model on the remaining features for each ``segment_col`` category with enough data."""
        features = [name for name in self._layout.features if name != segment_col]
        fits_df = fit_per_group(
            self._examples, segment_col, features, min_rows, self._settings
        )
        decoded_df, category = self._table.encoder.categories[segment_col].decode(
            fits_df, col("group"), "_segment"
        )
        return decoded_df.select(category.alias(segment_col), *fits_df.columns[1:])

    def against_live_model(self, live_model: ChurnModel) -> DataFrame:
        """Score usable test rows with the live model and a retrained one, returning both margins and accuracies."""
        layout, fit = self._layout, self._trainer().fit()
        test_df = filter_usable_records(
            self._table.split.side(self._records, TEST), layout
        )
        keep_cols = [layout.key, layout.label, "churned", "live_margin"]
        encoded_df = self._table.encoder.for_features().transform(
            live_model.with_margin(test_df, "live_margin"), *keep_cols
        )
        margins_df = materialize(
            encoded_df.select(*keep_cols, fit.linear.margin().alias("new_margin"))
        )
        accuracies = margins_df.agg(
            *(
                accuracy(f"{prefix}_margin").alias(f"{prefix}_accuracy")
                for prefix in ("live", "new")
            )
        ).first()
        accuracy_cols = {
            name: lit(value).cast("double")
            for name, value in accuracies.asDict().items()
        }
        return margins_df.drop("churned").withColumns(accuracy_cols)
