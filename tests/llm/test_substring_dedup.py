import random

import pytest
from pyspark.sql.functions import col, count, count_if, shiftrightunsigned, xxhash64

from staywatch.llm import count_min, joins, queries
from staywatch.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(count_min, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def test_sample_corpus_matches_brute_force(spark, corpus_folder, corpus_rows):
    expected = brute_force.remove_repeated_spans(
        corpus_rows("documents", "doc_id", "text")
    )
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
    digests = [(*row[:3], brute_force.sha256(row[3])) for row in expected]
    assert_same_rows(queries.repeated_passages(spark, corpus_folder), digests)


def test_sketch_finds_all_duplicates_across_partitions_with_few_false_positives(
    spark, either_plan
):
    key = shiftrightunsigned(xxhash64(col("id") % 290_000), 1)
    df = spark.range(0, 300_000, 1, 7).withColumn("key", key)
    candidates_df = count_min.RepeatSketch.of(df).repeated(df)
    duplicate_count, total_count = candidates_df.agg(
        count_if(col("id") % 290_000 < 10_000), count("*")
    ).first()
    assert duplicate_count == 20_000 and total_count - duplicate_count < 0.01 * 280_000


def test_handles_edge_case_rows_and_window_boundaries(spark, either_plan):
    passage = make_random_text(7, 60).split()
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(passage * 2)),
        (2, "before\t" + "\n".join(passage[5:55]) + "  after"),
        (3, " ".join(passage[:49])),
        (4, " ".join(passage).upper()),
        (5, " ".join(passage)),
        (5, " ".join(["other", "text", *passage])),
        (None, " ".join(passage)),
        (300, make_random_text(4, 80)),
        (301, "go " * 51 + make_random_text(1, 30_000)),
    ]
    expected = brute_force.remove_repeated_spans(rows)
    assert (2, 52, 50, "before after") in expected
    assert_same_rows(
        remove_repeated_passages(with_clashing_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("window_words", [1, 9])
def test_removes_overlapping_duplicates_with_two_word_vocabulary(spark, window_words):
    rng = random.Random(window_words)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    expected = brute_force.remove_repeated_spans(rows, window_words)
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), window_words), expected
    )


def test_deduplicates_edited_copies_and_nested_excerpts(spark, either_plan):
    rng = random.Random(0)
    texts = [make_random_text(seed, 300).split() for seed in range(3)]
    for i in range(120):
        source = rng.choice(texts)
        words = (
            source[rng.randrange(30) :][: rng.choice([50, 51, 75, 400])]
            if i % 3
            else list(source)
        )
        if i % 4:
            words.insert(rng.randrange(len(words) + 1), f"edit{i}")
        texts.append([*words, *rng.choice(texts)[:60]] if i % 5 == 0 else words)
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        brute_force.remove_repeated_spans(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
