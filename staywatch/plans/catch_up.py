"""Resumable drift monitoring over a backlog of daily batches, processed in date order."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import coalesce, col, count, row_number, when

from staywatch.errors import TrainingError
from staywatch.operators.stability import histograms_against_baseline, psi_summary
from staywatch.operators.svm import TrainingSettings
from staywatch.plans.monitoring import Gate
from staywatch.plans.training import retrain
from staywatch.session import run_concurrently
from staywatch.sources.datasets import checksum
from staywatch.sources.scratch import materialize, scratch_scope
from staywatch.sources.store import ModelStore

logger = logging.getLogger(__name__)

DAYS_PER_PASS = 7

KEPT = "kept"
RETRAINED = "retrained"
UNFIT = "unfit"
OUTDATED = "outdated"
INTERRUPTED = "interrupted"

_CHECKS_SCHEMA = (
    "feed_date date, content string, delivered_rows bigint, checked_version bigint, "
    "baseline_rows bigint, candidate_rows bigint, psi double, drifted boolean"
)
_OUTCOMES_SCHEMA = (
    "check_no bigint, action string, live_version bigint, test_accuracy double"
)


class FeedMonitor:
    """Checks each daily batch, however small, for drift from the store's current dataset and retrains on each alarm.

    Each day is scored in full with the live model's saved encoding, since refitting would change the codes
    daily. A day is fingerprinted by a checksum of its row keys, so late-arriving rows trigger a recheck.

    An alarm resolves to ``retrained``, to ``unfit`` if no model can be trained on that day's data, or to
    ``outdated`` if a later day has already been used to retrain. The last two leave the live model unchanged.
    Each check is journaled before it is acted on and determines the ID of the run it starts. A restart
    therefore completes an ``interrupted`` alarm and resumes without publishing anything twice.
    """

    def __init__(
        self,
        store: ModelStore,
        gate: Gate = Gate(),
        settings: TrainingSettings = TrainingSettings(),
    ) -> None:
        self._store = store
        self._gate = gate
        self._settings = settings
        self._layout = store.load().layout
        self._checks = store.journal("feed_checks")
        self._outcomes = store.journal("feed_alarms")

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process the new or changed days in ``feed`` and return the :meth:`history`."""
        last_check = self._checks.latest()
        if (
            last_check.get("drifted")
            and self._outcomes.latest().get("check_no") != last_check["entry_no"]
        ):
            with scratch_scope(self._store.spark):
                self._act_on_alarm(last_check, feed)
        pending_days = self._unchecked_days(feed)
        while pending_days:
            with scratch_scope(self._store.spark):
                num_processed = self._decide_until_retrained(
                    feed, pending_days[:DAYS_PER_PASS]
                )
            pending_days = pending_days[num_processed:]
        return self.history()

    def history(self) -> DataFrame:
        """Return one row per check with its metrics, action, resulting live version and any new version's accuracy.

        ``delivered_rows`` counts the day's distinct rows, and ``candidate_rows`` counts those with a non-null score.
        """
        checks = (
            self._checks.as_table(_CHECKS_SCHEMA)
            .withColumnRenamed("entry_no", "check_no")
            .drop("content")
        )
        outcomes = self._outcomes.as_table(_OUTCOMES_SCHEMA).drop("entry_no")
        return checks.join(outcomes, "check_no", "left").select(
            *checks.columns,
            (
                row_number().over(Window.partitionBy("feed_date").orderBy("check_no"))
                > 1
            ).alias("is_recheck"),
            coalesce("action", when(col("drifted"), INTERRUPTED).otherwise(KEPT)).alias(
                "action"
            ),
            coalesce("live_version", "checked_version").alias("live_version"),
            "test_accuracy",
        )

    def _unchecked_days(self, feed: DataFrame) -> list[Row]:
        keys_df = feed.select("feed_date", self._layout.key).distinct()
        key_checksum = checksum([self._layout.key]).cast("string").alias("content")
        daily_stats_df = keys_df.groupBy("feed_date").agg(
            key_checksum, count("*").alias("delivered_rows")
        )
        checked_df = self._checks.as_table(_CHECKS_SCHEMA).select(
            *daily_stats_df.columns
        )
        return sorted(set(daily_stats_df.collect()) - set(checked_df.collect()))

    def _decide_until_retrained(self, feed: DataFrame, days: Sequence[Row]) -> int:
        """Check ``days`` in one pass, stopping if a retrain makes later metrics stale. Return the number processed."""
        for num_processed, check in enumerate(self._check(feed, days), 1):
            entry_no = self._checks.append(check)
            if (
                check["drifted"]
                and self._act_on_alarm(check | {"entry_no": entry_no}, feed)
                == RETRAINED
            ):
                return num_processed
        return len(days)

    def _check(self, feed: DataFrame, days: Sequence[Row]) -> list[dict]:
        model = self._store.load()
        scored_df = model.score(
            feed.filter(col("feed_date").isin([day.feed_date for day in days]))
        )
        baseline, samples = run_concurrently(
            self._store.spark,
            lambda: materialize(
                model.score_complete(self._store.current().records()).select("p_stay")
            ),
            lambda: materialize(
                scored_df.select(self._layout.key, "feed_date", "p_stay").distinct()
            ),
        )
        histograms = histograms_against_baseline(
            baseline, samples, "p_stay", ["feed_date"], bins=self._gate.bins
        )
        psi_df = psi_summary(histograms, ["feed_date"], self._gate.threshold).fillna(
            0, "baseline_rows"
        )
        return [
            day.asDict()
            | row.asDict()
            | {"feed_date": str(day.feed_date), "checked_version": model.version}
            for day, row in zip(days, sorted(psi_df.collect()), strict=True)
        ]

    def _act_on_alarm(self, check: dict, feed: DataFrame) -> str:
        """Try to retrain on the drifted day, unless a later day has already been used. Return the action taken."""
        last_retrained_day = self._outcomes.latest().get("adopted_day", "")
        outcome = (
            {"action": OUTDATED}
            if check["feed_date"] < last_retrained_day
            else self._retrain(check, feed)
        )
        self._outcomes.append(
            {"check_no": check["entry_no"], "adopted_day": last_retrained_day} | outcome
        )
        return outcome["action"]

    def _retrain(self, check: dict, feed: DataFrame) -> dict:
        day, layout = check["feed_date"], self._layout
        day_df = feed.filter(col("feed_date") == date.fromisoformat(day)).select(
            layout.key, *layout.columns
        )
        dataset = self._store.add_dataset(day_df.distinct(), made_from=day_df)
        try:
            version = retrain(
                dataset,
                self._store,
                layout,
                self._settings,
                f"feed-{day}-{check['entry_no']}",
            )
        except TrainingError as error:
            logger.warning("%s has drifted, but the live model stays: %s", day, error)
            return {"action": UNFIT}
        accuracy = self._store.registration(version).test_accuracy
        return {
            "action": RETRAINED,
            "adopted_day": day,
            "live_version": version,
            "test_accuracy": accuracy,
        }
