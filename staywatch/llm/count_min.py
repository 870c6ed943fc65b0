"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding candidate duplicate keys.

The sketch width scales with the row count, so it does not saturate as the corpus grows. The layout is
blocked: each key maps to one block, and to one of 64 counters in each of the block's ``DEPTH`` rows.
Counters are capped at two. Each partition builds a partial sketch of its keys, and the partial sketches
are summed by block range, with one task per range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import getbit, least, shiftright

from staywatch.llm.arrays import is_run_start
from staywatch.llm.batches import Columns, map_partitions
from staywatch.operators.lookup import left_join_lookup

DEPTH = 3
ROW_NAMES = [f"row_{row}" for row in range(DEPTH)]
COUNTER_BITS = 6
COUNTERS = 2**COUNTER_BITS
# At this load factor, the false positive rate for unique keys is under 1%.
KEYS_PER_BLOCK = 12
RANGE_BLOCKS = 2**13
RANGE_COUNTERS = RANGE_BLOCKS * DEPTH * COUNTERS
BATCHES_PER_SKETCH = 50
BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class RepeatSketch:
    """A merged sketch. For each ``block`` and sketch row, ``table`` has a bitmap of the counters that reached two."""

    blocks: int
    table: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> RepeatSketch:
        """Build a sketch of the ``key`` column (uniform, non-negative 63-bit hashes). Scans ``rows`` twice."""
        blocks = max(1, math.ceil(rows.count() / KEYS_PER_BLOCK))
        partial_schema = "range bigint, counters array<int>, counts array<tinyint>"
        partial_sketches = map_partitions(
            rows.select("key"),
            partial(_build_partition_sketches, blocks=blocks),
            partial_schema,
        )
        merged_schema = ", ".join(f"{name} bigint" for name in ["block", *ROW_NAMES])
        return cls(
            blocks,
            partial_sketches.groupBy("range").applyInArrow(_merge_range, merged_schema),
        )

    def repeated(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` has an estimated count of at least two. There are no false negatives.

        Sketches up to ``BROADCAST_BYTES`` are broadcast. Larger ones are joined on ``block``.
        """
        if self.blocks * DEPTH * COUNTERS // 8 <= BROADCAST_BYTES:
            table = self.table.toArrow()
            bitmaps = np.zeros((self.blocks, DEPTH), np.int64)
            bitmaps[table["block"].to_numpy()] = np.column_stack(
                [table[name].to_numpy() for name in ROW_NAMES]
            )
            broadcast_bitmaps = rows.sparkSession.sparkContext.broadcast(bitmaps)
            return rows.mapInArrow(
                lambda batches: (
                    _probe(batch, broadcast_bitmaps.value) for batch in batches
                ),
                rows.schema,
            )
        block_id = shiftright("key", DEPTH * COUNTER_BITS) % self.blocks
        repeat_flags = [
            getbit(name, (shiftright("key", row * COUNTER_BITS) % COUNTERS).cast("int"))
            for row, name in enumerate(ROW_NAMES)
        ]
        joined_df = left_join_lookup(
            rows.withColumn("block", block_id), self.table, ["block"]
        )
        return joined_df.filter(least(*repeat_flags) == 1).select(rows.columns)


def _counter_indices(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Return each key's global counter indices, one per sketch row."""
    keys, rows = keys[:, None], np.arange(DEPTH)
    block_ids = (keys >> (DEPTH * COUNTER_BITS)) % blocks
    return (block_ids * DEPTH + rows) * COUNTERS + (
        keys >> (rows * COUNTER_BITS) & (COUNTERS - 1)
    )


def _build_partition_sketches(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[Columns]:
    """Yield partial sketches with one row per block range, stored sparsely since a partition updates few counters."""
    for batch_group in batched(batches, BATCHES_PER_SKETCH):
        keys = np.concatenate([batch["key"].to_numpy() for batch in batch_group])
        counters, counts = np.unique(_counter_indices(keys, blocks), return_counts=True)
        range_ids, counters = np.divmod(counters, RANGE_COUNTERS)
        range_starts = np.flatnonzero(is_run_start(range_ids))
        offsets = np.append(range_starts, len(range_ids))
        yield [
            range_ids[range_starts],
            *(
                pa.ListArray.from_arrays(offsets, values)
                for values in (counters, counts.clip(max=2))
            ),
        ]


def _merge_range(
    key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(RANGE_COUNTERS, np.int32)
    for part in parts:
        np.add.at(
            totals,
            part["counters"].flatten().to_numpy(),
            part["counts"].flatten().to_numpy().astype(np.int32),
        )
    bitmaps = np.packbits(totals >= 2, bitorder="little").view("<i8").reshape(-1, DEPTH)
    candidate_blocks = np.flatnonzero(bitmaps.all(axis=1))
    yield pa.record_batch(
        [
            candidate_blocks + key[0].as_py() * RANGE_BLOCKS,
            *bitmaps[candidate_blocks].T,
        ],
        ["block", *ROW_NAMES],
    )


def _probe(batch: pa.RecordBatch, bitmaps: np.ndarray) -> pa.RecordBatch:
    counters = _counter_indices(batch["key"].to_numpy(), len(bitmaps))
    repeat_flags = (
        bitmaps.ravel()[counters >> COUNTER_BITS] >> (counters & (COUNTERS - 1)) & 1
    )
    return batch.filter(pa.array(repeat_flags.all(axis=1)))
