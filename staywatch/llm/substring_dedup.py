"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Count every sliding window of words in a count-min sketch, keyed by its minimizer: the smallest hash of
   the half-length windows inside it. Equal windows have equal keys, so the sketch never underestimates how many
   documents contain a window. Adjacent windows usually share a key, so about a dozen need only one entry.
2. Group only the *runs* of such adjacent windows that the sketch flags as repeated, using a 128-bit
   cryptographic digest of their words for exact matching. Run boundaries are content-defined, so runs
   inside a duplicated passage match, and every occurrence after the first is removed in full.
3. Where different runs share a key, such as at the boundaries of a duplicated passage, make a second pass
   over those texts to group their individual windows.

Groups are only aggregated to their minimum ``doc_id``, so a passage may appear in any number of documents.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, floor, struct, xxhash64

from staywatch.llm.arrays import (
    expand_ranges,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    is_run_start,
)
from staywatch.llm.batches import Columns, with_computed_columns, map_texts
from staywatch.llm.count_min import RepeatSketch
from staywatch.llm.joins import join_to_texts
from staywatch.llm.words import SPLIT_ON_WHITESPACE, HASH_MULTIPLIER, Words
from staywatch.sources.scratch import materialize

WINDOW_WORDS = 50
DIGEST_BYTES = 16
# The text hash distinguishes rows that share a doc_id.
ROW_KEY = ["doc_id", "text_hash"]
RANGE_SCHEMA = "doc_id bigint, text_hash bigint, start int, stop int"
DIGEST = ["high", "low"]
DIGEST_SCHEMA = "high bigint, low bigint"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input, and repeats within a single document are kept. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by single spaces).

    Null text has no words and is returned as an empty string. Rows with the same ``doc_id`` are not
    deduplicated against each other. Rows with a null ``doc_id`` are excluded from duplicate matching.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )
    removal_ranges = _find_ranges_to_remove(
        texts.filter(col("doc_id").isNotNull()), window_words
    )
    joined = join_to_texts(
        texts, _merge_ranges_by_document(removal_ranges, window_words), ROW_KEY, "left"
    )
    cleaned = with_computed_columns(
        joined,
        _remove_ranges,
        "n_words bigint, n_removed bigint, text string",
        ("text", "ranges"),
    )
    return cleaned.select("doc_id", "n_words", "n_removed", "text")


def _find_ranges_to_remove(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the word ranges of duplicate runs and of duplicate windows within candidate runs."""
    extract_runs = partial(_extract_keyed_runs, window_words=window_words)
    runs = materialize(
        map_texts(texts, extract_runs, f"{RANGE_SCHEMA}, key bigint, {DIGEST_SCHEMA}")
    )
    flagged_runs = materialize(
        _find_duplicate_or_candidate_runs(
            materialize(RepeatSketch.of(runs).repeated(runs))
        )
    )
    duplicate_windows = _find_duplicate_windows(
        texts, flagged_runs.filter("NOT copied"), window_words
    )
    return flagged_runs.filter("copied").drop("copied").unionByName(duplicate_windows)


def _find_duplicate_or_candidate_runs(runs: DataFrame) -> DataFrame:
    """Return runs ``copied`` from an earlier document, plus first occurrences that share a key across documents.

    The first document containing a window is also the first containing its run, so duplicates need no second pass.
    """
    id_bounds = materialize(_doc_id_bounds_by_key(runs, ["key", *DIGEST]))
    keys = id_bounds.groupBy("key").agg(
        (F.min("first_id") < F.max("first_id")).alias("contested")
    )
    joined = _join_materialized(id_bounds, keys.filter("contested"), ["key"], "left")
    candidates = joined.filter("contested OR first_id < last_id").select(
        *DIGEST, "first_id", "contested"
    )
    flagged_runs = _join_materialized(runs, candidates, DIGEST).withColumn(
        "copied", col("first_id") < col("doc_id")
    )
    return flagged_runs.filter("copied OR contested").select(
        *ROW_KEY, "start", "stop", "copied"
    )


def _find_duplicate_windows(
    texts: DataFrame, runs: DataFrame, window_words: int
) -> DataFrame:
    """Return the windows in ``runs`` that also appear in a run from an earlier document."""
    joined = join_to_texts(
        texts, _merge_ranges_by_document(runs, window_words), ROW_KEY, "inner"
    )
    passages = materialize(
        map_texts(joined, _extract_range_texts, f"{RANGE_SCHEMA}, text string")
    )
    schema = f"doc_id bigint, text_hash bigint, start int, {DIGEST_SCHEMA}"
    windows = map_texts(
        passages, partial(_window_digests, window_words=window_words), schema
    )
    shared_digests = (
        _doc_id_bounds_by_key(windows, DIGEST)
        .filter("first_id < last_id")
        .drop("last_id")
    )
    duplicates = _join_materialized(windows, shared_digests, DIGEST).filter(
        "first_id < doc_id"
    )
    return duplicates.select(
        *ROW_KEY, "start", (col("start") + window_words).alias("stop")
    )


def _doc_id_bounds_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )


def _join_materialized(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``right`` before joining, so both sides are plain shuffles and Spark can split skewed partitions."""
    return left.join(materialize(right).hint("shuffle_hash"), on, how)


def _merge_ranges_by_document(ranges: DataFrame, window_words: int) -> DataFrame:
    """Merge each document's overlapping ranges into one list. Each range must be at least one window long.

    Ranges that start within one window length of each other overlap, so they are pre-aggregated. This bounds
    the number of ranges per row by its text length, regardless of how often the row is duplicated.
    """
    binned = ranges.groupBy(*ROW_KEY, floor(col("start") / window_words))
    ranges = binned.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    window_spec = "PARTITION BY doc_id, text_hash ORDER BY start, stop"
    prev_max_stop = expr(
        f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = ranges.select(
        *ROW_KEY, "start", "stop", (col("start") > prev_max_stop).alias("opens")
    )
    numbered = flagged.withColumn(
        "stretch", expr(f"count_if(opens) OVER ({window_spec})")
    )
    merged = numbered.groupBy(*ROW_KEY, "stretch").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "stop")).alias("ranges")
    )


def _extract_keyed_runs(batch: pa.RecordBatch, window_words: int) -> Columns:
    """Return one row per run of adjacent windows with the same sketch key, including the digest of its words."""
    words = Words.split(batch["text"], SPLIT_ON_WHITESPACE)
    half_window = (window_words + 1) // 2
    half_starts, half_stops, _ = words.windows(half_window)
    hashes = np.zeros(words.bounds[-1], np.uint64)
    hashes[half_starts] = words.hashes(half_starts, half_stops)
    starts, stops, offsets = words.windows(window_words)
    keys = _sliding_minimum(hashes, window_words - half_window + 1)[starts]
    rows = offsets_to_run_ids(offsets)
    run_start_mask = is_run_start(rows, keys)
    rows, row_offsets = rows[run_start_mask], words.bounds[rows[run_start_mask]]
    sketch_keys = (keys[run_start_mask] * HASH_MULTIPLIER >> np.uint64(1)).astype(
        np.int64
    )
    starts = starts[run_start_mask]
    stops = stops[np.roll(run_start_mask, -1)]
    return [
        *_row_keys(batch, rows),
        starts - row_offsets,
        stops - row_offsets,
        sketch_keys,
        *_digests(words, starts, stops),
    ]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_range_texts(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"], SPLIT_ON_WHITESPACE)
    rows, starts, stops = _flatten_ranges(batch["ranges"])
    row_offsets = words.bounds[rows]
    return [
        *_row_keys(batch, rows),
        starts,
        stops,
        list(words.phrases(row_offsets + starts, row_offsets + stops)),
    ]


def _window_digests(batch: pa.RecordBatch, window_words: int) -> Columns:
    words = Words.split(batch["text"], SPLIT_ON_WHITESPACE)
    starts, stops, offsets = words.windows(window_words)
    rows = offsets_to_run_ids(offsets)
    starts_in_doc = starts - words.bounds[rows] + batch["start"].to_numpy()[rows]
    return [*_row_keys(batch, rows), starts_in_doc, *_digests(words, starts, stops)]


def _digests(words: Words, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the high and low 64-bit halves of each word range's digest."""
    digests = b"".join(
        sha256(phrase).digest()[:DIGEST_BYTES]
        for phrase in words.phrases(starts, stops)
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> Columns:
    words = Words.split(texts, SPLIT_ON_WHITESPACE)
    rows, starts, stops = _flatten_ranges(ranges)
    keep_mask = np.ones(words.bounds[-1], bool)
    lengths = np.diff(words.offsets)
    keep_mask[
        expand_ranges(
            *merge_ranges(words.bounds[rows] + starts, words.bounds[rows] + stops)
        )
    ] = False
    joined = np.frombuffer(words.joined, np.uint8)[
        np.repeat(keep_mask, lengths)
    ].tobytes()
    byte_offsets = lengths_to_offsets(
        run_sums(lengths * keep_mask, words.bounds)
    ).tolist()
    cleaned = [
        joined[start:stop].removesuffix(b" ")
        for start, stop in zip(byte_offsets, byte_offsets[1:])
    ]
    return [
        words.counts,
        run_sums((~keep_mask).astype(np.int64), words.bounds),
        cleaned,
    ]


def _flatten_ranges(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of ranges into arrays of row indices, starts and stops."""
    starts, stops = (field.to_numpy() for field in ranges.flatten().flatten())
    return (
        offsets_to_run_ids(
            lengths_to_offsets(ranges.value_lengths().fill_null(0).to_numpy())
        ),
        starts,
        stops,
    )


def _row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    return [batch[name].take(rows) for name in ROW_KEY]
