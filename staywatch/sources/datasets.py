"""Immutable, content-addressed dataset snapshots."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from staywatch.functions.literals import quoted
from staywatch.layout import RecordLayout
from staywatch.operators.split import TEST, ExactSplit
from staywatch.operators.split_table import SplitTable, encode_and_split
from staywatch.sources.folder import Folder, Journal
from staywatch.sources.model_files import load_encoder, save_encoder


class Dataset:
    """A stored snapshot and its lazily created encoded splits."""

    def __init__(self, folder: Folder, name: str) -> None:
        self.name = name
        self._folder = folder
        self._journal = Journal(folder, f"datasets/{name}")

    @classmethod
    def add(
        cls, folder: Folder, records: DataFrame, source_df: DataFrame | None = None
    ) -> Dataset:
        """Store ``records`` idempotently: the same rows, in any order, return the existing dataset without a write.

        If ``records`` is expensive to compute, pass its upstream table as ``source_df`` to fingerprint that instead.
        """
        df = records if source_df is None else source_df
        row_count, hash_sum = df.agg(count("*"), checksum(df.columns)).first()
        dataset = cls(
            folder,
            hashlib.sha256(
                f"{records.dtypes}|{row_count}|{hash_sum}".encode()
            ).hexdigest()[:32],
        )
        existing_part = dataset._journal.latest().get("records")
        if not existing_part or not folder.exists(existing_part["name"]):
            stats = {"row_count": row_count} if source_df is None else {}
            dataset._journal.append(
                {"records": folder.write_part(records, "snapshots"), **stats}
            )
        return dataset

    @property
    def row_count(self) -> int:
        return self._journal.latest().get("row_count") or self.records().count()

    def records(self) -> DataFrame:
        return self._folder.read_parts(self._journal.latest()["records"])

    def splits(self, layout: RecordLayout) -> SplitTable:
        """Return the encoded table, partitioned by split. It is computed and written on first use."""
        state = self._journal.latest()
        encoder = (
            load_encoder(self._folder, state["encoder"]) if "encoder" in state else None
        )
        if encoder and encoder.layout == layout:
            return SplitTable(
                self._folder.read_parts(state["splits"]),
                encoder,
                ExactSplit(**state["cut"]),
            )
        table = encode_and_split(self.records(), layout)
        self._journal.amend(
            state,
            splits=self._folder.write_part(
                table.rows, "splits", partition_by=["split"]
            ),
            encoder=save_encoder(self._folder, table.encoder),
            cut=asdict(table.split),
        )
        return self.splits(layout)

    def test_records(self, layout: RecordLayout) -> DataFrame:
        """Return the raw records in the test split."""
        return self.splits(layout).split.side(self.records(), TEST)


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of ``columns`` that is independent of row order."""
    # xxhash64 skips nulls, so without the null flags, swapping a value with an adjacent null would hash the same.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quoted, columns))
    return expr(f"sum(cast(xxhash64({hash_args}) AS decimal(28, 0)))")
