import math
import random

import pytest

from staywatch.llm import queries
from staywatch.llm import top_k as search
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import with_clashing_columns


def make_vector_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def test_sample_embeddings_match_brute_force(
    spark, corpus_folder, corpus_rows, many_partitions
):
    vectors = brute_force.quantize_embeddings(
        corpus_rows("embeddings", "vec_id", "embedding")
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0
    }
    assert_same_rows(
        queries.nearest_vectors(spark, corpus_folder),
        brute_force.find_nearest_neighbours(query_vectors, vectors, 20),
    )


@pytest.mark.parametrize("largest", [1, 10**5, 10**9])
def test_handles_ties_duplicates_and_large_scores_across_query_blocks(
    spark, monkeypatch, many_partitions, largest
):
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 1500)
    rng = random.Random(largest)
    vectors = {
        vec_id: [rng.randint(-largest, largest) for _ in range(5)]
        for vec_id in range(-50, 250)
    }
    vectors |= dict.fromkeys(range(0, 250, 3), [largest] * 5)
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0
    }
    neighbours_df = search.top_k(
        make_vector_df(spark, query_vectors.items()),
        make_vector_df(spark, vectors.items()),
        k=7,
    )
    assert_same_rows(
        neighbours_df, brute_force.find_nearest_neighbours(query_vectors, vectors, 7)
    )


def test_finds_best_negative_score_when_vector_is_not_top_in_any_dimension(spark):
    vectors = {
        vec_id: [-1, -30] if vec_id % 2 else [-30, -1] for vec_id in range(1, 40)
    } | {40: [-9, -9]}
    neighbours_df = search.top_k(
        make_vector_df(spark, [(0, [1, 1])]),
        make_vector_df(spark, vectors.items()),
        k=1,
    )
    assert neighbours_df.collect() == [(0, 1, 40, -18)]


def test_handles_edge_case_embeddings_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [0.5, -0.26]),
        (1, [0.25]),
        (2, []),
        (3, [-0.001, 1.0, 2.0]),
        (3, [-0.001, 1.0, 2.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_local_df(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = search.quantize(with_clashing_columns(df))
    expected = brute_force.quantize_embeddings(valid_rows)
    assert_same_rows(
        search.top_k(vectors_df, vectors_df),
        brute_force.find_nearest_neighbours(expected, expected, 20),
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = make_vector_df(spark, [(1, [1])])
    empty_df = make_vector_df(spark, [])
    assert (
        search.top_k(vectors_df, empty_df).collect()
        == search.top_k(empty_df, vectors_df).collect()
        == []
    )


def test_raises_on_64_bit_score_overflow(spark):
    vectors_df = make_vector_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        search.top_k(vectors_df, vectors_df)
