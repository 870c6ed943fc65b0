"""Score drift reports that compare a model's scores with those on the baseline snapshot.

Binning takes two passes, so only the scores are materialized to scratch storage first. That is far
cheaper than reading and scoring the records twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
)

from staywatch.functions.draws import DEFAULT_SEED
from staywatch.functions.literals import array_literal
from staywatch.functions.psi import (
    DEFAULT_BINS,
    DRIFT_THRESHOLD,
    is_drifted,
    psi_from_counts,
)
from staywatch.operators.encoding import fit_encoder
from staywatch.operators.lookup import fill_missing_groups
from staywatch.operators.panel import ModelPanel
from staywatch.operators.scoring import ChurnModel
from staywatch.operators.stability import (
    CellCounts,
    compare_bins,
    histograms_against_baseline,
    psi_summary,
    pooled_histograms,
)
from staywatch.session import run_concurrently
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import materialize

PERCENT_LEVELS = (1, 5, 25, 50, 75, 95, 99)
REPLAYED_DAYS_PER_PASS = 31


def _materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def _score_records(records: DataFrame, model: ChurnModel, *keep: str) -> DataFrame:
    return model.score_complete(records).select(*keep, "p_stay")


def _deduplicated_scores(
    records: DataFrame, model: ChurnModel, key: str, day: str | Column
) -> DataFrame:
    """Score, then deduplicate, so only three columns are shuffled. Rows sharing a key are assumed identical."""
    return model.score_complete(records).select(key, day, "p_stay").distinct().drop(key)


def score_bins(
    baseline: DataFrame, candidate: DataFrame, model: ChurnModel
) -> DataFrame:
    """Return score drift per bin. If either input has no scores, its proportions and the PSI terms are null."""
    base_scores, cand_scores = _materialize_all(
        _score_records(baseline, model), _score_records(candidate, model)
    )
    return compare_bins(base_scores, cand_scores, "p_stay")


def psi_by_segment(
    baseline: DataFrame, candidate: DataFrame, model: ChurnModel, segment: str
) -> DataFrame:
    """Evaluate the drift gate per value of the ``segment`` column, to detect drift that the overall PSI hides."""
    base_scores, cand_scores = _materialize_all(
        _score_records(baseline, model, segment),
        _score_records(candidate, model, segment),
    )
    return psi_summary(
        pooled_histograms(base_scores, cand_scores, "p_stay", [segment]), [segment]
    )


def _daily_histograms(
    baseline: DataFrame, feed: DataFrame, model: ChurnModel
) -> DataFrame:
    base_scores, daily_scores = _materialize_all(
        _score_records(baseline, model),
        _deduplicated_scores(feed, model, model.layout.key, "feed_date"),
    )
    return histograms_against_baseline(
        base_scores, daily_scores, "p_stay", ["feed_date"]
    )


def psi_by_day(baseline: DataFrame, feed: DataFrame, model: ChurnModel) -> DataFrame:
    """Compute the PSI of each feed date's scores against the full baseline."""
    psi_df = psi_summary(_daily_histograms(baseline, feed, model), ["feed_date"])
    return psi_df.withColumnRenamed("candidate_rows", "day_rows")


def psi_intervals_by_day(
    baseline: DataFrame,
    feed: DataFrame,
    model: ChurnModel,
    resamples: int = 4000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the daily PSI with its bootstrap 5th and 95th percentiles.

    With fixed bins, resampling rows is equivalent to drawing bin counts from a multinomial
    distribution, so the bootstrap needs only the two histograms rather than the rows.
    """

    def bootstrap_interval(day: dict) -> list[float | None]:
        if day["psi"] is None:
            return [None, None]
        rng = np.random.default_rng([seed, day["feed_date"].toordinal()])
        histograms = (
            np.array(day["baseline_counts"]),
            np.array(day["candidate_counts"]),
        )
        resampled_counts = [
            rng.multinomial(counts.sum(), counts / counts.sum(), resamples)
            for counts in histograms
        ]
        return np.quantile(
            psi_from_counts(*resampled_counts), [0.05, 0.95], method="inverted_cdf"
        ).tolist()

    def add_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = pa.array(
                map(bootstrap_interval, batch.to_pylist()), pa.list_(pa.float64())
            )
            yield batch.append_column("bounds", bounds)

    psi_df = psi_summary(
        _daily_histograms(baseline, feed, model),
        ["feed_date", "baseline_counts", "candidate_counts"],
    )
    return psi_df.mapInArrow(
        add_intervals, f"{psi_df.schema.toDDL()}, bounds array<double>"
    ).selectExpr(
        "feed_date",
        "candidate_rows AS day_rows",
        "psi",
        "bounds[0] AS psi_low",
        "bounds[1] AS psi_high",
    )


def replay_gate(
    baseline: DataFrame,
    feed: DataFrame,
    model: ChurnModel,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Replay the daily drift gate with a fixed model. Each drifted day becomes the new baseline.

    Which two days are compared depends on all earlier decisions. Each pass aggregates a month of scores
    into bins fine enough to compare any pair of its days, then evaluates the gate on those counts.
    """
    base_scores = _score_records(baseline, model).withColumn(
        "feed_date", lit(None).cast("date")
    )
    scores = materialize(
        base_scores.unionByName(
            _deduplicated_scores(feed, model, model.layout.key, "feed_date")
        )
    )
    agg_exprs = (
        F.min("p_stay").alias("lo"),
        F.max("p_stay").alias("hi"),
        count("*").alias("rows"),
    )
    stats_by_date = {
        row.feed_date: row
        for row in scores.groupBy("feed_date").agg(*agg_exprs).collect()
    }
    initial_baseline = stats_by_date.pop(None, None)
    daily_stats = sorted(stats_by_date.values())
    if initial_baseline:
        decisions = _replay(scores, initial_baseline, daily_stats, threshold)
    else:
        decisions = [
            (day.feed_date, None, 0, day.rows, None, False) for day in daily_stats
        ]
    schema = "feed_date date, baseline_date date, baseline_rows bigint, day_rows bigint, psi double, drifted boolean"
    return create_local_df(feed.sparkSession, decisions, schema)


def _replay(
    scores: DataFrame, baseline: Row, daily_stats: Sequence[Row], threshold: float
) -> Iterator[tuple]:
    for batch in batched(daily_stats, REPLAYED_DAYS_PER_PASS):
        cell_counts = _pairwise_cell_counts(scores, [baseline, *batch])
        for day in batch:
            counts = (
                cell_counts.histogram((stats.feed_date,), *_pooled(baseline, day))
                for stats in (baseline, day)
            )
            psi = float(psi_from_counts(*counts))
            yield day.feed_date, baseline.feed_date, baseline.rows, day.rows, psi, psi > threshold
            if psi > threshold:
                baseline = day


def _pooled(one: Row, other: Row) -> tuple[float, float]:
    return min(one.lo, other.lo), max(one.hi, other.hi)


def _pairwise_cell_counts(scores: DataFrame, sample_stats: Sequence[Row]) -> CellCounts:
    baseline_date, *other_dates = (stats.feed_date for stats in sample_stats)
    batch_scores = scores.filter(
        col("feed_date").eqNullSafe(baseline_date) | col("feed_date").isin(other_dates)
    )
    ranges = {_pooled(*pair) for pair in combinations(sample_stats, 2)}
    return CellCounts(batch_scores, "p_stay", ["feed_date"], ranges, DEFAULT_BINS)


def psi_by_caller(
    baseline: DataFrame, requests: DataFrame, panel: ModelPanel
) -> DataFrame:
    """Compute each caller's PSI against the baseline, scoring both with the model version that served the requests."""
    is_complete = panel.layout.is_complete()
    scored = panel.score_as_of(
        requests.filter(is_complete), "received_at", ["request_id", "caller"]
    )
    deduped = (
        scored.dropna(subset="model_version")
        .select("request_id", "model_version", "caller", "p_stay")
        .distinct()
    )
    histograms = histograms_against_baseline(
        panel.score_each(baseline.filter(is_complete)),
        materialize(deduped.drop("request_id")),
        "p_stay",
        by=["caller"],
        within=["model_version"],
    )
    keys = ["model_version", "caller"]
    return psi_summary(histograms, keys).select(
        *keys, col("candidate_rows").alias("requests"), "psi", "drifted"
    )


def saved_versus_refitted_codes(
    baseline: DataFrame, candidate: DataFrame, panel: ModelPanel
) -> DataFrame:
    """Compare each version's PSI under saved and per-snapshot encoders, to reveal alerts caused by re-encoding."""
    spark = baseline.sparkSession
    layout = panel.layout

    def score_saved(snapshot: DataFrame) -> DataFrame:
        return panel.score_each(snapshot.filter(layout.is_complete()))

    def score_refitted(snapshot: DataFrame) -> DataFrame:
        encoded = fit_encoder(snapshot, layout).transform(
            snapshot.filter(layout.is_complete())
        )
        return panel.score_each_encoded(materialize(encoded.select(*layout.features)))

    def psi_by_version(
        score_fn: Callable[[DataFrame], DataFrame], output_col: str
    ) -> DataFrame:
        base_scores, cand_scores = run_concurrently(
            spark, partial(score_fn, baseline), partial(score_fn, candidate)
        )
        psi_df = psi_summary(
            pooled_histograms(base_scores, cand_scores, "p_stay", ["model_version"]),
            ["model_version"],
        )
        return psi_df.select("model_version", col("psi").alias(output_col))

    report = create_local_df(
        spark, [(model.version,) for model in panel.models], "model_version bigint"
    )
    tasks = partial(psi_by_version, score_saved, "psi_saved"), partial(
        psi_by_version, score_refitted, "psi_refit"
    )
    for psi_df in run_concurrently(spark, *tasks):
        report = fill_missing_groups(report, psi_df, ["model_version"])
    return report.withColumn(
        "same_decision", is_drifted(col("psi_saved")) == is_drifted(col("psi_refit"))
    )


def score_quantiles_by_day(
    requests: DataFrame,
    model: ChurnModel,
    percent_levels: Sequence[int] = PERCENT_LEVELS,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute approximate daily percentiles of request scores, with relative rank error at most 1 / ``accuracy``."""
    scores = _deduplicated_scores(
        requests, model, "request_id", to_date("received_at").alias("request_date")
    )
    quantiles = percentile_approx(
        "p_stay", [level / 100 for level in percent_levels], accuracy
    )
    daily_stats = scores.groupBy("request_date").agg(
        count("*").alias("requests"), quantiles.alias("found")
    )
    quantiles_by_level = map_from_arrays(array_literal(percent_levels, "int"), "found")
    exploded = daily_stats.select(
        "*", explode(quantiles_by_level).alias("percent_level", "p_stay")
    )
    return exploded.select("request_date", "percent_level", "requests", "p_stay")
