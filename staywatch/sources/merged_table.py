"""A Parquet table with atomic merges and exactly-once writes of streaming micro-batches."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.folder import Folder, Journal
from staywatch.sources.local import create_local_df

ALWAYS_REWRITTEN_BYTES = 2**20
READER_GRACE_SECONDS = 3600


class MergedTable:
    """A merge-on-read table that ``combine`` reduces to one row per key, e.g. by keeping the latest or summing.

    ``combine`` must give the same result however its input is batched. Each merge writes a new part,
    and an older part is compacted only once the newer parts together reach its size. A small
    batch therefore never rewrites a large table, and the number of parts stays logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._folder = Folder(spark, path)
        self._journal = Journal(self._folder, "journal")
        self._schema = schema
        self._combine = combine
        self._superseded: deque[tuple[float, dict]] = deque()

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Merge ``rows`` unless this or a later ``batch_id`` is already committed. Return whether they were merged.

        Without a ``batch_id``, rows are always merged, which is safe when ``combine`` is idempotent.
        """
        state = self._journal.latest()
        parts = state.get("parts", [])
        last_batch_id = state.get("last_batch", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return False
        num_retained = _parts_to_keep([part["bytes"] for part in parts])
        if parts[num_retained:]:
            rows = rows.unionByName(
                self._folder.read_parts(*parts[num_retained:]).select(*rows.columns)
            )
        new_part = self._folder.write_part(self._combine(rows), "parts")
        progress = {} if batch_id is None else {"last_batch": batch_id}
        self._journal.amend(state, parts=[*parts[:num_retained], new_part], **progress)
        self._retire(parts[num_retained:])
        return True

    def _retire(self, parts: list[dict]) -> None:
        """Queue superseded parts written by this instance, and delete those past the reader grace period."""
        now = time.monotonic()
        self._superseded.extend(
            (now, part) for part in parts if self._folder.wrote(part)
        )
        while self._superseded and now - self._superseded[0][0] >= READER_GRACE_SECONDS:
            self._folder.discard_part(self._superseded.popleft()[1])

    def read(self) -> DataFrame:
        """Return the current table snapshot. It is unaffected by later merges for ``READER_GRACE_SECONDS``."""
        parts = self._journal.latest().get("parts", [])
        if not parts:
            return create_local_df(self._folder.spark, [], self._schema)
        rows = self._folder.read_parts(*parts)
        return rows if len(parts) == 1 else self._combine(rows)

    def superseded_paths(self) -> list[str]:
        """List unreferenced part paths, e.g. from earlier runs. They are safe to delete while the table is idle."""
        active_names = {
            part["name"] for part in self._journal.latest().get("parts", [])
        }
        stored_names = (f"parts/{name}" for name in self._folder.names("parts"))
        return [
            f"{self._folder.path}/{name}"
            for name in stored_names
            if name not in active_names
        ]


def _parts_to_keep(sizes: list[int]) -> int:
    for index, size in enumerate(sizes):
        if size <= max(ALWAYS_REWRITTEN_BYTES, sum(sizes[index + 1 :])):
            return index
    return len(sizes)
