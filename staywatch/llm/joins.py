"""Join narrow per-document results back to the documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from staywatch.llm.batches import temp_column_name
from staywatch.llm.key_filter import BloomFilter
from staywatch.sources.scratch import materialize

BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 48


def join_to_texts(
    docs: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join ``docs`` to a table with at most one row per key, keeping the key columns of ``docs``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``lookup_df`` is materialized and, if its
    estimated size fits in ``BROADCAST_BYTES``, broadcast to avoid shuffling the documents. Otherwise, a
    Bloom filter of its keys is broadcast and only candidate matches are shuffled; the remaining documents
    are scanned again if the join keeps them. If there are too many keys for the filter, all documents are
    shuffled once. Documents are never sorted, and both sides use plain shuffles, so adaptive query
    execution can split skewed partitions.
    """
    lookup_df = materialize(lookup_df)
    # JSON length is a conservative estimate of row size that also covers nested columns.
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    row_count, total_bytes = lookup_df.agg(
        count("*"), zeroifnull(F.sum(row_bytes))
    ).first()
    if total_bytes <= BROADCAST_BYTES:
        return _join(docs, broadcast(lookup_df), on, how)
    keys_df = lookup_df.select(
        *(col(name).try_cast(docs.schema[name].dataType).alias(name) for name in on)
    )
    if not (bloom_filter := BloomFilter.of(keys_df, row_count, BROADCAST_BYTES)):
        return _join(docs, lookup_df.hint("shuffle_hash"), on, how)
    candidates_df, unmatched_df = bloom_filter.split(docs)
    # Spark optimizes away a join with an empty table: it either passes the rows through or prunes their scan.
    return _join(candidates_df, lookup_df.hint("shuffle_hash"), on, how).union(
        _join(unmatched_df, lookup_df.limit(0), on, how)
    )


def _join(
    docs: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {name: temp_column_name() for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return docs.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
