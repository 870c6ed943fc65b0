from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm import decontamination, queries
from staywatch.llm.decontamination import (
    BenchmarkWindows,
    cut_leaks,
    drop_contaminated,
    find_contamination,
)
from staywatch.llm.fm_index import FmIndex, build_suffix_array
from staywatch.sources.local import create_local_df
from staywatch.sources.scratch import scratch_path, scratch_scope
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)

SYMBOLS = st.lists(st.integers(1, 4), max_size=80)
TEXTS = st.lists(st.text("aaabbc", max_size=25).map(" ".join), min_size=1, max_size=4)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def collect_hits(contamination_df):
    rows = contamination_df.select("doc_id", "n_words", "spans", "item_ids").collect()
    return [
        (doc_id, n_words, [i for span in spans for i in range(*span)], ids)
        for doc_id, n_words, spans, ids in rows
    ]


@given(SYMBOLS, st.sampled_from([1, 2**28]))
def test_suffix_array_is_sorted(symbols, scale):
    terminated = [*symbols, 0]
    assert build_suffix_array(np.array(terminated) * scale).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )


@settings(deadline=None)
@given(SYMBOLS, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    symbols = [*symbols, 4]
    index = FmIndex(np.array(symbols))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 10))
def test_window_matching_has_no_false_negatives(texts, items, window_size):
    block = pa.table({"item_id": [str(i) for i in range(len(items))], "text": items})
    empty_hits = pa.array([[]] * len(texts))
    n_words, spans, item_ids = BenchmarkWindows.of(block, window_size).add_hits(
        pa.array(texts), empty_hits, empty_hits
    )
    hit_positions = [
        [i for span in doc_spans for i in range(span["start"], span["stop"])]
        for doc_spans in spans
    ]
    expected = brute_force.leaks(
        list(enumerate(texts)), list(enumerate(items)), window_size
    )
    assert list(zip(range(len(texts)), n_words, hit_positions, item_ids)) == expected


def test_benchmark_overlap_matches_brute_force(spark, corpus_folder, corpus_rows):
    leaks = brute_force.leaks(
        corpus_rows("documents", "doc_id", "text"),
        corpus_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (i, n, len(hits), len(ids), brute_force.sha256(",".join(ids)), bool(hits))
        for i, n, hits, ids in leaks
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, corpus_folder), expected)


@pytest.mark.parametrize(("block_bytes", "shard_bytes"), [(2**20, 2**21), (150, 1)])
def test_edge_cases_match_brute_force_across_block_and_shard_sizes(
    spark, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    words = make_random_text(9, 14).split()
    question = " ".join(words)
    items = [(9, question), (10, question), (10, question)]
    items += [(2, "Go, go!"), (3, None), (4, "?!"), (None, "語"), (5, "ünï")]
    rows = [
        *make_edge_case_rows(),
        (1, f"so: {'-'.join(words[2:]).upper()} go go"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
        (4, f"{question} x {question}"),
    ]
    result = find_contamination(
        with_clashing_columns(documents(spark, rows)).coalesce(1),
        benchmark(spark, items),
    )
    assert_same_rows(collect_hits(result), brute_force.leaks(rows, items))


def test_merges_hits_across_blocks_without_materializing_corpus(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 150)
    words = make_random_text(5, 60).split()
    items = [(start, " ".join(words[start : start + 12])) for start in range(0, 48, 6)]
    contaminated = [
        (start, " ".join(words[start : start + 20])) for start in range(0, 40, 2)
    ]
    rows = [
        *contaminated,
        *contaminated[:3],
        *((seed, make_random_text(seed, 5000)) for seed in range(100, 130)),
    ]
    with scratch_scope(spark):
        hits = collect_hits(
            find_contamination(documents(spark, rows), benchmark(spark, items))
        )
        scratch_bytes = sum(
            file.stat().st_size
            for file in Path(scratch_path(spark, "any")).parent.rglob("*.parquet")
        )
    assert_same_rows(hits, brute_force.leaks(rows, items))
    assert 0 < scratch_bytes < sum(len(text) for _, text in rows) / 20


def test_cut_leaks_removes_only_contaminated_spans(spark):
    docs = documents(
        spark,
        [(1, "É:  What is\n2+2? Four. what IS 2 2"), (2, " clean  text "), (3, None)],
    )
    result = cut_leaks(docs, benchmark(spark, [(1, "what is 2 + 2")])).select(
        "doc_id", "text", "n_hit"
    )
    assert_same_rows(
        result, [(1, "É:  ? Four. ", 8), (2, " clean  text ", 0), (3, None, 0)]
    )


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    clean = documents(spark, make_edge_case_rows())
    contaminated = documents(spark, [(1, "the exam question")])
    result = drop_contaminated(
        with_clashing_columns(clean.union(contaminated)),
        benchmark(spark, [(1, "Exam question")]),
    )
    assert_same_rows(result, with_clashing_columns(clean))


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert collect_hits(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, [], [])]
