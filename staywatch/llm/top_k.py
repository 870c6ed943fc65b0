"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into ``LISTS`` slices, so a score is the sum of that many partial scores, one
from each slice's score list. Every partition holds the lists for its own candidates.

1. Each partition takes the top entries of each of its lists and emits the highest-scoring ones. The k-th
   highest score overall is a safe cutoff, since k candidates are known to reach it.
2. The cutoff is broadcast. A candidate can only reach it if one of its partial scores is at least
   ``cutoff / LISTS``, so only the entries at or above that uniform threshold are selected.
3. Their remaining partial scores are looked up. Only entries whose total reaches the cutoff are emitted.

Each query therefore shuffles on the order of ``partitions + k`` rows rather than ``partitions * k``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, size, transform

from staywatch.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    offsets_to_run_ids,
    is_run_start,
)
from staywatch.llm.batches import Columns, map_partitions
from staywatch.llm.blocks import collect_in_blocks
from staywatch.sources.scratch import materialize, scratch_path

LISTS = 2
QUERY_BLOCK_BYTES = 32 * 2**20
TILE_QUERIES, TILE_CANDIDATES = 64, 8192
NO_CUTOFF = np.iinfo(np.int64).min
ENTRIES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to ``(vec_id, vector)``, mapping each component to ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = transform(components, lambda x: floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs are ``(vec_id, vector)`` with integer components. Ties go to the smaller ``vec_id``,
    and a query never matches its own id. Rows with a null id, vector or component are dropped, duplicate
    ids keep their smallest vector, and short vectors are zero-padded. Raises an error if scores could
    overflow 64 bits. Queries are processed in blocks of ``QUERY_BLOCK_BYTES``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    output_path = scratch_path(candidates.sparkSession, "neighbours")
    queries = materialize(_deduplicate_vectors(queries))
    candidates = materialize(_deduplicate_vectors(candidates))
    # Aim for 2k entries across all partitions. A query that gets fewer than k has no cutoff.
    partition_limit = min(
        k, math.ceil(2 * k / max(candidates.rdd.getNumPartitions(), 1))
    )
    for query_block in collect_in_blocks(
        queries, 8 * (size("vector") + 1), QUERY_BLOCK_BYTES
    ):
        ids, vectors = _as_matrix(query_block.sort_by("vec_id"))
        queries_bc = spark.sparkContext.broadcast((ids, vectors))
        initial_entries = _gather_top_entries(
            candidates,
            queries_bc,
            partial(_select_list_heads, count=partition_limit),
            partition_limit,
        )
        kth_entries = _rank_top_k(initial_entries, k).filter(col("rank") == k).toArrow()
        cutoffs = np.full(len(ids), NO_CUTOFF)
        cutoffs[np.searchsorted(ids, kth_entries["query_id"].to_numpy())] = kth_entries[
            "score"
        ].to_numpy()
        cutoffs_bc = spark.sparkContext.broadcast(cutoffs)
        qualifying_entries = _gather_top_entries(
            candidates, queries_bc, partial(_select_by_cutoff, cutoffs=cutoffs_bc), k
        )
        _rank_top_k(qualifying_entries, k).write.mode("append").parquet(output_path)
        for broadcast_var in (queries_bc, cutoffs_bc):
            broadcast_var.unpersist()
    return spark.read.schema(RESULT_SCHEMA).parquet(output_path)


@dataclass(frozen=True)
class ScoreLists:
    """A tile of partial scores, indexed as ``partial[list, query, candidate]``. ``queries`` slices the query block."""

    queries: slice
    query_ids: np.ndarray
    vec_ids: np.ndarray
    partial: np.ndarray

    def resolve(
        self, flat_indices: np.ndarray, cutoffs: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the partial scores at the flattened (query, candidate) indices and return one entry per column."""
        scores = (
            self.partial.reshape(LISTS, -1)[:, flat_indices]
            .sum(axis=0)
            .astype(np.int64)
        )
        rows, columns = np.divmod(flat_indices, len(self.vec_ids))
        entries = np.stack([self.query_ids[rows], self.vec_ids[columns], scores])
        return entries[
            :, (entries[0] != entries[1]) & (cutoffs is None or scores >= cutoffs[rows])
        ]


def _select_list_heads(lists: ScoreLists, count: int) -> np.ndarray:
    """Phase 1: select the top ``count`` entries of each list, plus one to allow for a self-match."""
    num_candidates = len(lists.vec_ids)
    top_n = min(count + 1, num_candidates)
    top_indices = np.argpartition(lists.partial, -top_n, axis=2)[:, :, -top_n:]
    return lists.resolve(
        np.unique(
            top_indices + num_candidates * np.arange(len(lists.query_ids))[:, None]
        )
    )


def _select_by_cutoff(lists: ScoreLists, cutoffs: Broadcast) -> np.ndarray:
    """Phases 2 and 3: select entries that meet the uniform threshold and keep those whose total meets the cutoff."""
    tile_cutoffs = cutoffs.value[lists.queries]
    threshold = ((tile_cutoffs + LISTS - 1) // LISTS).astype(lists.partial.dtype)
    return lists.resolve(
        np.flatnonzero((lists.partial >= threshold[:, None]).any(axis=0)), tile_cutoffs
    )


def _gather_top_entries(
    candidates: DataFrame,
    queries_bc: Broadcast,
    select_entries: Callable[[ScoreLists], np.ndarray],
    keep: int,
) -> DataFrame:
    """Select entries from each partition's score lists, emitting at most ``keep`` per query per partition."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_entries = np.empty((3, 0), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE_CANDIDATES):
                tiles = _compute_score_lists(
                    *queries_bc.value,
                    *_as_matrix(batch[start : start + TILE_CANDIDATES]),
                )
                top_entries = _top_entries_per_query(
                    [
                        top_entries,
                        *(
                            _top_entries_per_query([select_entries(tile)], keep)
                            for tile in tiles
                        ),
                    ],
                    keep,
                )
        yield list(top_entries)

    return map_partitions(candidates, search_partition, ENTRIES_SCHEMA)


def _compute_score_lists(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> Iterator[ScoreLists]:
    num_dims = min(queries.shape[1], vectors.shape[1])
    dtype = _select_exact_dtype(queries[:, :num_dims], vectors[:, :num_dims])
    query_slices, candidate_slices = (
        np.array_split(matrix[:, :num_dims].astype(dtype), LISTS, axis=1)
        for matrix in (queries, vectors)
    )
    for start in range(0, len(queries), TILE_QUERIES):
        rows = slice(start, start + TILE_QUERIES)
        partial_scores = np.empty((LISTS, len(query_ids[rows]), len(ids)), dtype)
        for left, right, scores in zip(query_slices, candidate_slices, partial_scores):
            np.matmul(left[rows], right.T, out=scores)
        yield ScoreLists(rows, query_ids[rows], ids, partial_scores)


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that holds every intermediate sum exactly, using the product of the norms as a bound."""
    upper_bound = math.prod(
        max(np.linalg.norm(matrix, axis=1).max(initial=0), 1)
        for matrix in (queries, vectors)
    )
    for dtype, precision_bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if upper_bound < 0.99 * 2**precision_bits:
            return dtype
    raise OverflowError("the inner products of these vectors may not fit 64 bits")


def _top_entries_per_query(parts: Iterable[np.ndarray], keep: int) -> np.ndarray:
    entries = np.hstack(list(parts))
    entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
    indices = np.arange(entries.shape[1])
    return entries[
        :, indices - np.maximum.accumulate(indices * is_run_start(entries[0])) < keep
    ]


def _rank_top_k(entries: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return entries.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _as_matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a zero-padded matrix with one vector per row."""
    vectors = pa.chunked_array(rows["vector"]).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[
        offsets_to_run_ids(lengths_to_offsets(lengths)),
        expand_ranges(0 * lengths, lengths),
    ] = vectors.flatten().to_numpy()
    return rows["vec_id"].to_numpy(), matrix
