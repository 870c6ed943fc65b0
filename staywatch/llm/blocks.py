"""Collect an arbitrarily large query set in blocks of bounded size, to be sent to tasks one at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64


def collect_in_blocks(
    queries: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct rows into blocks of about ``block_bytes`` and collect them one at a time.

    Always yields at least one block, which may be empty.
    """
    total_bytes = queries.agg(F.sum(row_bytes)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        yield queries.filter(
            pmod(xxhash64(*queries.columns), lit(num_blocks)) == block_id
        ).distinct().toArrow()
