"""Reports updated incrementally from a stream, with no cutoff for late-arriving rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
    window,
)

from staywatch.functions import psi
from staywatch.functions.literals import array_literal
from staywatch.layout import RecordLayout
from staywatch.operators.lookup import broadcast_if_small
from staywatch.operators.metrics import is_correct, safe_divide
from staywatch.operators.scoring import ChurnModel
from staywatch.operators.selection import latest_per_key
from staywatch.operators.stability import psi_summary, value_range
from staywatch.sources.folder import Folder
from staywatch.sources.merged_table import MergedTable
from staywatch.sources.scratch import materialize
from staywatch.sources.store import ModelStore
from staywatch.sources.tables import feed_schema, requests_schema
from staywatch.streaming.batch_tables import BatchTable, DatedBatch
from staywatch.streaming.job import StreamJob, decide_once

# Requests are stored by server time, which is identical across duplicates and cannot be set by the caller.
_REQUEST = "request_id bigint, received_at timestamp_ntz"


def _request_time() -> Column:
    return coalesce("requested_at", "received_at")


class RunningReport(StreamJob):
    """A report pinned to the latest model as of its first start. Every stored row records that ``model_version``.

    Metrics from different models cannot be aggregated, so a restart keeps the pinned version even if
    newer ones have been published. To use a new model, start the job with a new ``output``.
    """

    def __init__(
        self,
        store: ModelStore,
        output: str,
        source_schema: Callable[[RecordLayout], str],
    ) -> None:
        pinned = decide_once(
            Folder(store.spark, output),
            "model",
            lambda: {"version": store.registration().version},
        )
        self._model = store.load(**pinned)
        super().__init__(store.spark, output, source_schema(self._model.layout))

    def _table(
        self, name: str, schema: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        def combine_with_version(rows: DataFrame) -> DataFrame:
            return combine(rows).withColumn(
                "model_version", self._model.version_column()
            )

        return MergedTable(
            self.spark,
            self.location(name),
            f"{schema}, model_version bigint",
            combine_with_version,
        )


class HourlyPredictions(RunningReport):
    """Aggregates requests, rejections, predicted churners and the mean score by hourly window and caller."""

    def __init__(self, store: ModelStore, output: str) -> None:
        super().__init__(store, output, requests_schema)
        key_ddl = "hour_start timestamp_ntz, caller string"
        metric_ddl = "requests bigint, rejected bigint, predicted_churners bigint, p_stay_sum double, mean_p_stay double"
        self._seen = BatchTable(
            self.spark,
            self.location("requests"),
            f"{_REQUEST}, {key_ddl}, margin double",
        )
        self._hours = self._table("hours", f"{key_ddl}, {metric_ddl}", self._add_up)

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("requests", "rejected", "predicted_churners", "p_stay_sum")
        )
        totals = rows.groupBy("hour_start", "caller").agg(*sums)
        return totals.withColumn(
            "mean_p_stay", safe_divide("p_stay_sum", col("requests") - col("rejected"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._model.with_margin(batch).withColumn(
            "hour_start", window(_request_time(), "1 hour").start
        )
        new_requests = DatedBatch(
            self._seen, batch, batch_id, "received_at"
        ).store_first_seen(scored, "request_id")
        batch_totals = new_requests.groupBy("hour_start", "caller").agg(
            count("*").alias("requests"),
            count_if(isnull("margin")).alias("rejected"),
            count_if(col("margin") > 0).alias("predicted_churners"),
            F.sum(self._model.sigmoid.p_stay(col("margin"))).alias("p_stay_sum"),
        )
        self._hours.merge(batch_totals, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read().drop("p_stay_sum", "model_version")


class DailyDrift(RunningReport):
    """Computes the daily PSI of request scores. The baseline histogram is pinned along with the model."""

    def __init__(self, store: ModelStore, output: str, baseline: DataFrame) -> None:
        super().__init__(store, output, requests_schema)
        self._baseline = decide_once(
            self.output,
            "baseline",
            lambda: _compute_baseline_histogram(baseline, self._model),
        )
        self._seen = BatchTable(
            self.spark,
            self.location("requests"),
            f"{_REQUEST}, request_date date, bin_no int",
        )
        schema = "request_date date, candidate_counts array<bigint>, requests bigint, psi double, drifted boolean"
        self._days = self._table("days", schema, self._add_up)

    def _add_up(self, rows: DataFrame) -> DataFrame:
        sums = array(
            *(
                F.sum(col("candidate_counts")[index])
                for index in range(psi.DEFAULT_BINS)
            )
        )
        histograms = rows.groupBy("request_date").agg(
            sums.alias("candidate_counts"),
            array_literal(self._baseline["counts"], "bigint").alias("baseline_counts"),
        )
        summary = psi_summary(histograms, ["request_date", "candidate_counts"])
        return summary.drop("baseline_rows").withColumnRenamed(
            "candidate_rows", "requests"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        binned = self._model.score_complete(batch).withColumns(
            {
                "request_date": to_date(_request_time()),
                "bin_no": psi.bin_by_edges("p_stay", self._baseline["edges"]),
            }
        )
        new_requests = DatedBatch(
            self._seen, batch, batch_id, "received_at"
        ).store_first_seen(binned, "request_id")
        batch_counts = new_requests.groupBy("request_date").agg(
            psi.count_per_bin().alias("candidate_counts")
        )
        self._days.merge(batch_counts, batch_id)

    def result(self) -> DataFrame:
        return self._days.read().drop("candidate_counts", "model_version")


def _compute_baseline_histogram(records: DataFrame, model: ChurnModel) -> dict:
    scores = materialize(model.score_complete(records).select("p_stay"))
    lo, hi = value_range(scores, "p_stay").first()
    edges = [] if lo is None else psi.inner_edges(lo, hi)
    (counts,) = (
        scores.withColumn("bin_no", psi.bin_by_edges("p_stay", edges))
        .agg(psi.count_per_bin())
        .first()
    )
    return {"edges": edges, "counts": counts}


class LatestRisk(RunningReport):
    """Tracks each customer's score from their most recent complete request."""

    def __init__(self, store: ModelStore, output: str) -> None:
        super().__init__(store, output, requests_schema)
        self._customer = self._model.layout.identifier
        risk_ddl = "request_id bigint, request_time timestamp_ntz, prediction string, p_stay double"
        schema = f"`{self._customer}` string, {risk_ddl}"
        self._customers = self._table("customers", schema, self._newest)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self._customer], ["request_time", "request_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scored = self._model.score_complete(batch.filter(isnotnull(self._customer)))
        risk_columns = [
            "request_id",
            _request_time().alias("request_time"),
            "prediction",
            "p_stay",
        ]
        self._customers.merge(scored.select(self._customer, *risk_columns), batch_id)

    def result(self) -> DataFrame:
        return self._customers.read().drop("model_version")


class DailyAccuracy(RunningReport):
    """Computes daily model accuracy on the labelled feed, using the latest row per customer and day.

    For each customer and day in a batch, the previous latest row is retracted from the counts and the new
    one is added. Only the batch and stored rows with matching keys are shuffled, never a whole day.
    """

    def __init__(self, store: ModelStore, output: str) -> None:
        super().__init__(store, output, feed_schema)
        layout = self._layout = self._model.layout
        key_ddl = f"`{layout.identifier}` string, feed_date date, loaded_at timestamp_ntz, `{layout.key}` bigint"
        self._rows = BatchTable(
            self.spark,
            self.location("rows"),
            f"{key_ddl}, churned boolean, margin double",
        )
        count_ddl = ", ".join(f"{name} bigint" for name in _accuracy_count_conditions())
        self._days = self._table(
            "days", f"feed_date date, {count_ddl}, accuracy double", self._add_up
        )

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("feed_date").agg(
            *(F.sum(name).alias(name) for name in _accuracy_count_conditions())
        )
        return totals.withColumn("accuracy", safe_divide("correct_rows", "row_count"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        layout = self._layout
        scored = self._model.with_margin(
            batch.filter(isnotnull(layout.identifier))
        ).select(
            layout.identifier,
            "feed_date",
            "loaded_at",
            layout.key,
            layout.is_churner().alias("churned"),
            when(layout.is_labelled(), col("margin")).alias("margin"),
        )
        dated_batch = DatedBatch(self._rows, batch, batch_id, "feed_date")
        keys = [layout.identifier, "feed_date"]
        order_by = ["loaded_at", layout.key]
        incoming = dated_batch.store(latest_per_key(scored, keys, order_by))
        existing = dated_batch.earlier_rows().join(
            broadcast_if_small(incoming.select(*keys)), keys, "left_semi"
        )
        previous = latest_per_key(existing, keys, order_by)
        current = latest_per_key(previous.unionByName(incoming), keys, order_by)
        changelog = current.withColumn("sign", lit(1)).unionByName(
            previous.withColumn("sign", lit(-1))
        )
        deltas = (
            when(cond, col("sign")).otherwise(0).alias(name)
            for name, cond in _accuracy_count_conditions().items()
        )
        self._days.merge(changelog.select("feed_date", *deltas), batch_id)

    def result(self) -> DataFrame:
        return (
            self._days.read()
            .filter(col("row_count") > 0)
            .drop("correct_rows", "model_version")
        )


def _accuracy_count_conditions() -> dict[str, Column]:
    """Return the predicate for each count column. Only usable rows have a non-null margin."""
    return {
        "row_count": isnotnull("margin"),
        "churners": isnotnull("margin") & col("churned"),
        "predicted_churners": col("margin") > 0,
        "correct_rows": is_correct(),
    }
