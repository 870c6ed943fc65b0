"""Robustness reports: sensitivity of a model and its drift monitor to input perturbations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, inline, when

from staywatch.functions.draws import DEFAULT_SEED, PortableRandom
from staywatch.functions.literals import array_literal
from staywatch.operators.lookup import fill_missing_groups
from staywatch.operators.metrics import accuracy
from staywatch.operators.perturbation import (
    Perturbation,
    Perturber,
    uniform_to_noise,
    apply_integer_step,
)
from staywatch.operators.scoring import ChurnModel, filter_usable_records
from staywatch.operators.stability import histograms_against_baseline, psi_summary
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import materialize

ALL_FEATURES = "all"


def gate_sensitivity(
    snapshot: DataFrame,
    model: ChurnModel,
    feature: str = "tenure",
    chance_percents: Sequence[int] = (30, 100),
    biases: Sequence[int] = (-1, 0, 1),
    noise_scales: Sequence[int] = (10, 20, 40),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the score PSI after perturbing an integer feature with each combination of probability, bias and scale.

    Encoded records and random draws are computed once and reused across all combinations.
    """
    layout = model.layout
    keys = ["chance_percent", "bias", "noise_scale"]
    schema = ", ".join(f"{name} int" for name in keys)
    param_grid = list(product(chance_percents, biases, noise_scales))
    random_cols = (
        PortableRandom(layout.key, seed)
        .uniform(f"{feature}|{purpose}")
        .alias(f"_{purpose}")
        for purpose in ("gate", "noise")
    )
    encoded_df = materialize(
        model.encoder.transform(snapshot.filter(layout.is_complete()), *random_cols)
    )

    exploded_params = inline(
        array_literal(
            [dict(zip(keys, params)) for params in param_grid], f"struct<{schema}>"
        )
    )
    noisy_value = apply_integer_step(
        col(feature), uniform_to_noise(col("_noise"), col("bias")) * col("noise_scale")
    )
    variant_value = when(
        col("_gate") < col("chance_percent") / 100, noisy_value
    ).otherwise(col(feature))
    variants_df = encoded_df.select("*", exploded_params).withColumns(
        {"_original": col(feature), feature: variant_value}
    )

    extra_aggs = [count_if(col(feature) != col("_original")).alias("changed_rows")]
    baseline_df = model.score_encoded(encoded_df)
    perturbed_df = model.score_encoded(variants_df)
    psi_df = psi_summary(
        histograms_against_baseline(
            baseline_df, perturbed_df, "p_stay", keys, also=extra_aggs
        ),
        [*keys, "changed_rows"],
    )
    param_grid_df = create_local_df(snapshot.sparkSession, param_grid, schema)
    report_df = fill_missing_groups(
        param_grid_df,
        psi_df.drop("baseline_rows", "candidate_rows"),
        keys,
        ["changed_rows"],
    )
    return report_df.fillna({"drifted": False})


def flips_under_perturbation(
    snapshot: DataFrame, model: ChurnModel, perturbation: Perturbation = Perturbation()
) -> DataFrame:
    """Report prediction flips and accuracy when features are perturbed one at a time and all at once."""
    layout = model.layout
    non_feature_cols = [
        name for name in snapshot.columns if name not in layout.features
    ]
    perturber = Perturber(
        snapshot,
        layout.key,
        replace(perturbation, exclude=[*perturbation.exclude, *non_feature_cols]),
    )

    def add_encoded_columns(df: DataFrame, prefix: str) -> DataFrame:
        joined_df, encoded_exprs = model.encoder.expressions(df)
        return joined_df.select(
            *df.columns,
            *(expr.alias(prefix + name) for name, expr in encoded_exprs.items()),
        )

    def select_variant_value(name: str) -> Column:
        return when(
            col("feature").isin(name, ALL_FEATURES), col(f"_new_{name}")
        ).otherwise(col(f"_old_{name}"))

    baseline_df = add_encoded_columns(
        filter_usable_records(snapshot, layout), "_old_"
    ).withColumn("before", model.linear.margin("_old_"))
    variants = [*perturber.columns, ALL_FEATURES]
    metrics_df = (
        add_encoded_columns(perturber.apply(baseline_df), "_new_")
        .withColumn("feature", explode(array_literal(variants, "string")))
        .withColumns({name: select_variant_value(name) for name in layout.features})
        .withColumn("after", model.linear.margin())
        .groupBy("feature")
        .agg(
            count("*").alias("row_count"),
            count_if((col("before") > 0) != (col("after") > 0)).alias("flipped_rows"),
            accuracy("before").alias("accuracy_before"),
            accuracy("after").alias("accuracy_after"),
        )
    )
    variants_df = create_local_df(
        snapshot.sparkSession, [(name,) for name in variants], "feature string"
    )
    return fill_missing_groups(
        variants_df, metrics_df, ["feature"], ["row_count", "flipped_rows"]
    )
