"""Build the next snapshot by upserting daily batches into the customer table."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staywatch.layout import SUBSCRIBER, RecordLayout
from staywatch.operators.ordering import with_global_row_number
from staywatch.operators.selection import latest_per_key
from staywatch.session import run_concurrently
from staywatch.sources.merged_table import MergedTable
from staywatch.sources.tables import feed_schema


class CustomerTable:
    """Stores the latest record for each customer.

    Records are ranked by feed date, then load time, then row key, and feed rows always supersede snapshot
    rows. This ordering depends only on row values, so batches may be late, duplicated or out of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: RecordLayout = SUBSCRIBER
    ) -> None:
        self._spark = spark
        self._layout = layout
        schema = feed_schema(layout)
        self._customers = MergedTable(spark, f"{path}/customers", schema, self._newest)
        self._unidentified = MergedTable(
            spark, f"{path}/unidentified", schema, lambda df: df.distinct()
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, [self._layout.identifier], ["feed_date", "loaded_at", self._layout.key]
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot that feed batches are applied to."""
        null_feed_metadata = {
            "feed_date": lit(None).cast("date"),
            "loaded_at": lit(None).cast("timestamp_ntz"),
        }
        self.upsert(snapshot.withColumns(null_feed_metadata))

    def upsert(self, batch_df: DataFrame) -> None:
        """Idempotently upsert a batch, quarantining rows with a null customer identifier."""
        layout = self._layout
        typed_cols = (
            col(column).cast(data_type) for column, data_type in layout.fields
        )
        updates_df = batch_df.select(layout.key, "feed_date", "loaded_at", *typed_cols)
        has_identifier = col(layout.identifier).isNotNull()
        run_concurrently(
            self._spark,
            lambda: self._customers.merge(updates_df.filter(has_identifier)),
            lambda: self._unidentified.merge(updates_df.filter(~has_identifier)),
        )

    def read(self) -> DataFrame:
        """Return one row per customer with the record columns, source_row_id and feed_date (null for snapshot rows)."""
        source_row_id = col(self._layout.key).alias("source_row_id")
        return self._customers.read().select(
            *self._layout.columns, source_row_id, "feed_date"
        )

    def as_snapshot(self) -> DataFrame:
        """Return the records with new row keys, since snapshot and feed keys may collide."""
        layout = self._layout
        rekeyed_df = with_global_row_number(
            self.read().select(*layout.columns), [layout.identifier], layout.key
        )
        return rekeyed_df.select(layout.key, *layout.columns)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated rows with a null customer identifier."""
        return self._unidentified.read()


def batch_by_arrival(feed: DataFrame, days_per_batch: int) -> Iterator[DataFrame]:
    """Split a backlog into ``days_per_batch``-day batches by load date, so readers see each as soon as it is merged."""
    load_date = col("loaded_at").cast("date")
    pending_dates = sorted(
        day for (day,) in feed.select(load_date).distinct().collect()
    )
    while pending_dates:
        batch_dates = [
            day
            for day in pending_dates
            if day - pending_dates[0] < timedelta(days_per_batch)
        ]
        pending_dates = pending_dates[len(batch_dates) :]
        yield feed.filter(load_date.between(batch_dates[0], batch_dates[-1]))


def merge_feed(
    snapshot: DataFrame,
    feed: DataFrame,
    path: str,
    layout: RecordLayout = SUBSCRIBER,
    days_per_batch: int = 14,
) -> CustomerTable:
    """Upsert the snapshot and feed into the customer table at ``path``. Previously merged rows have no effect."""
    table = CustomerTable(snapshot.sparkSession, path, layout)
    table.start_from(snapshot)
    for batch_df in batch_by_arrival(feed, days_per_batch):
        table.upsert(batch_df)
    return table
