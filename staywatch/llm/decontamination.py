"""Detect benchmark contamination in training texts using one FM-index per shard.

Each task splits its documents into shards, indexes each shard's words, runs a backward search for the
benchmark windows and locates the matches. Matching is exact rather than hash-based, and the search
needs no shuffle. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    unhex,
)

from staywatch.llm.arrays import (
    expand_ranges,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_run_ids,
    is_run_start,
)
from staywatch.llm.batches import Columns, with_computed_columns, temp_column_name
from staywatch.llm.blocks import collect_in_blocks
from staywatch.llm.fm_index import FmIndex
from staywatch.llm.joins import join_to_texts
from staywatch.llm.words import LOWERCASE_SPLIT_ON_PUNCTUATION, Words
from staywatch.operators.lookup import union_all
from staywatch.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20
HIT_TYPES = {
    "spans": "array<struct<start: bigint, stop: bigint>>",
    "item_ids": "array<string>",
}
# FM-index symbols: the document separator, a word outside the shard's vocabulary, and the first regular word id.
DOCUMENT_END, ABSENT, FIRST_WORD = 1, 2, 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each row with its overlap with ``benchmark (item_id, text)``, replacing same-named columns.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The added columns are ``n_words``; ``spans``, the merged half-open word ranges that match a window;
    ``n_hit``, the number of words in those spans; and ``item_ids``, the matching items' ids as sorted strings.

    Null texts have no words. Duplicate documents get the same result, and duplicate items count once. Items
    with a null id contribute to ``spans`` but not ``item_ids``. A benchmark larger than ``BENCHMARK_BLOCK_BYTES``
    is searched in blocks. Each block requires a scan of the corpus, and only its hits are materialized.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text").isNotNull()
    )
    blocks = collect_in_blocks(items, octet_length("text") + 1, BENCHMARK_BLOCK_BYTES)
    block_windows = (BenchmarkWindows.of(block, window_words) for block in blocks)
    final_pass_windows = next(block_windows)
    prior_hits = [
        materialize(_find_hits_by_content_hash(docs, windows))
        for windows in block_windows
    ]
    annotated_df = _accumulate_block_hits(
        (
            _with_hits(docs, union_all(prior_hits))
            if prior_hits
            else docs.withColumns(_empty_hit_columns())
        ),
        final_pass_windows,
    )
    hit_word_count = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return annotated_df.withColumn("n_hit", hit_word_count)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain a benchmark window and return the rest unchanged."""
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window_words
    )
    return annotated_df.filter("n_hit = 0").select("row.*")


def cut_leaks(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Run :func:`find_contamination` and remove each span (first word's start to last word's end) from ``text``."""
    return with_computed_columns(
        find_contamination(docs, benchmark, window_words),
        _remove_spans_batch,
        "text string",
        ("text", "spans"),
    )


def _accumulate_block_hits(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Count each text's words and merge one block's hits into its existing ``spans`` and ``item_ids``."""
    schema = ", ".join(
        [
            "n_words bigint",
            *(f"{name} {data_type}" for name, data_type in HIT_TYPES.items()),
        ]
    )
    return with_computed_columns(
        docs, windows.add_hits, schema, ("text", *HIT_TYPES), SHARD_BYTES
    )


def _find_hits_by_content_hash(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Return one block's hits, with one row per distinct matching text, keyed by content hash."""
    annotated_df = _accumulate_block_hits(
        docs.select("text").withColumns(_empty_hit_columns()), windows
    )
    return (
        annotated_df.filter(size("spans") > 0)
        .select(_content_hash().alias("content"), *HIT_TYPES)
        .distinct()
    )


def _with_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join ``hits`` to the documents on content hash. ``hits`` has at most one row per text and block."""
    hash_col = temp_column_name()
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in HIT_TYPES)
    hits_by_hash = hits.groupBy(col("content").alias(hash_col)).agg(*agg_exprs)
    joined_df = join_to_texts(
        docs.drop(*HIT_TYPES).withColumn(hash_col, _content_hash()),
        hits_by_hash,
        [hash_col],
        "left",
    )
    return joined_df.withColumns(
        {name: coalesce(name, empty) for name, empty in _empty_hit_columns().items()}
    ).drop(hash_col)


def _empty_hit_columns() -> dict[str, Column]:
    return {name: array().cast(data_type) for name, data_type in HIT_TYPES.items()}


def _content_hash() -> Column:
    return unhex(sha2("text", 256))


@dataclass(frozen=True)
class BenchmarkWindows:
    """Word windows of one benchmark block. Window ``w`` is ``words[starts[w]:stops[w]]``, from item ``items[w]``."""

    item_ids: list[str | None]
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> BenchmarkWindows:
        words = Words.split(
            block["text"].combine_chunks(), LOWERCASE_SPLIT_ON_PUNCTUATION
        )
        starts, stops, offsets = words.windows(window_words, short_texts_whole=True)
        return cls(
            block["item_id"].to_pylist(),
            *words.vocabulary(),
            starts,
            stops,
            offsets_to_run_ids(offsets),
        )

    def add_hits(
        self, texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> Columns:
        """Index one shard and merge this block's hits with those from previous blocks."""
        words = Words.split(texts, LOWERCASE_SPLIT_ON_PUNCTUATION)
        vocabulary, word_ids = words.vocabulary()
        index = FmIndex(
            np.insert(word_ids + FIRST_WORD, words.bounds[1:], DOCUMENT_END)
        )
        text_starts = words.bounds + np.arange(len(words.bounds))
        starts, stops, phrase_ids, items_by_phrase = self._occurrences(
            index, vocabulary
        )

        spans = prior_spans.to_pylist()
        item_ids = prior_item_ids.to_pylist()
        hit_offsets = np.searchsorted(starts, text_starts)
        for row in np.flatnonzero(
            np.diff(hit_offsets) + prior_spans.value_lengths().to_numpy()
        ):
            hits = slice(hit_offsets[row], hit_offsets[row + 1])
            spans[row] = _merge_spans(
                spans[row],
                starts[hits] - text_starts[row],
                stops[hits] - text_starts[row],
            )
            matched_ids = set(item_ids[row]).union(
                *(
                    items_by_phrase[phrase_id]
                    for phrase_id in np.unique(phrase_ids[hits])
                )
            )
            item_ids[row] = sorted(matched_ids - {None})
        return [words.counts, spans, item_ids]

    def _occurrences(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """Return the start, stop and phrase id of each match, sorted by start, and the item ids for each phrase.

        Identical windows are deduplicated into one phrase and located once, however many items contain them.
        """
        benchmark_word_ids = (
            pc.index_in(vocabulary, value_set=self.vocabulary).fill_null(-1).to_numpy()
        )
        shared_word_ids = np.flatnonzero(benchmark_word_ids >= 0)
        symbols = np.full(len(self.vocabulary), ABSENT)
        symbols[benchmark_word_ids[shared_word_ids]] = shared_word_ids + FIRST_WORD
        symbols = symbols[self.words]
        candidates = self._possible(index, symbols)
        row_ranges = index.search(
            symbols, self.starts[candidates], self.stops[candidates]
        )

        match_indices = np.flatnonzero(row_ranges[0] < row_ranges[1])
        matches = np.vstack(
            [row_ranges, self.stops[candidates] - self.starts[candidates]]
        )[:, match_indices]
        (low, high, lengths), window_phrase_ids = np.unique(
            matches, axis=1, return_inverse=True
        )
        items_by_phrase = [set() for _ in low]
        for phrase_id, item_index in zip(
            window_phrase_ids.ravel(), self.items[candidates[match_indices]]
        ):
            items_by_phrase[phrase_id].add(self.item_ids[item_index])

        starts = index.locate(expand_ranges(low, high))
        phrase_ids = offsets_to_run_ids(lengths_to_offsets(high - low))
        order = np.argsort(starts)
        return (
            starts[order],
            (starts + lengths[phrase_ids])[order],
            phrase_ids[order],
            items_by_phrase,
        )

    def _possible(self, index: FmIndex, symbols: np.ndarray) -> np.ndarray:
        """Return candidate windows: those for which the shard contains every word and a half-length n-gram.

        The n-grams are aligned to a fixed stride, so adjacent windows share one and a single search can prune them all.
        """
        cumulative_absent = lengths_to_offsets(symbols == ABSENT)
        candidates = np.flatnonzero(
            cumulative_absent[self.starts] == cumulative_absent[self.stops]
        )
        starts = self.starts[candidates]
        lengths = self.stops[candidates] - self.starts[candidates]
        ngram_lengths = (lengths + 1) // 2
        ngram_starts = starts + -starts % (lengths - ngram_lengths + 1)
        is_new_ngram = is_run_start(ngram_starts, ngram_lengths)
        low, high = index.search(
            symbols,
            ngram_starts[is_new_ngram],
            (ngram_starts + ngram_lengths)[is_new_ngram],
        )
        return candidates[(low < high)[np.cumsum(is_new_ngram) - 1]]


def _merge_spans(
    prior_spans: list[dict], starts: np.ndarray, stops: np.ndarray
) -> list[dict]:
    prior_bounds = np.array(
        [(span["start"], span["stop"]) for span in prior_spans], np.int64
    ).reshape(-1, 2)
    starts, stops = merge_ranges(
        np.append(starts, prior_bounds[:, 0]), np.append(stops, prior_bounds[:, 1])
    )
    return [
        {"start": start, "stop": stop}
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> Columns:
    return [
        [
            _remove_spans(text, text_spans) if text_spans else text
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
    ]


def _remove_spans(text: str, spans: list[dict]) -> str:
    data = text.encode()
    word_bounds = [
        match.span()
        for match in re.finditer(
            rb"[^ ]+", data.translate(LOWERCASE_SPLIT_ON_PUNCTUATION)
        )
    ]
    byte_spans = [
        (0, 0),
        *(
            (word_bounds[span["start"]][0], word_bounds[span["stop"] - 1][1])
            for span in spans
        ),
        (len(data), len(data)),
    ]
    return b"".join(
        data[prev_span[1] : next_span[0]]
        for prev_span, next_span in pairwise(byte_spans)
    ).decode()
