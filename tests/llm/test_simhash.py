import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, explode, shiftleft, xxhash64

from staywatch.llm import golay, joins, queries, simhash
from staywatch.llm.components import connected_components
from staywatch.operators import lookup
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_clashing_columns,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value: int, bits) -> int:
    return to_signed_int64(value ^ sum(1 << bit for bit in bits))


def make_fingerprint_df(spark, fingerprints):
    return create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus_folder, corpus_rows):
    expected = brute_force.find_near_duplicates(
        corpus_rows("documents", "doc_id", "text")
    )
    assert (
        len({root for _, _, root in expected})
        < len({value for _, value, _ in expected})
        < len(expected)
    )
    expected_hex = [(doc_id, f"{value:016x}", root) for doc_id, value, root in expected]
    assert_same_rows(queries.near_duplicates(spark, corpus_folder), expected_hex)


@pytest.mark.parametrize("bit", range(golay.WORD_BITS))
def test_values_one_bit_apart_share_a_golay_key(bit):
    values = np.arange(0, 2**golay.WORD_BITS, 101)
    keys = golay.fuzzy_keys(values)[:, :, None]
    flipped_keys = golay.fuzzy_keys(values ^ 1 << bit)[:, None, :]
    assert len(np.unique(golay.syndromes(values))) == 2**golay.CHECK_BITS
    assert ((keys == flipped_keys) & (keys != golay.NO_KEY)).any(axis=(1, 2)).all()


def test_pairs_share_a_bucket_for_up_to_four_bit_flips_across_segments(spark):
    rng, pairs = random.Random(0), []
    for flip_counts in (
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ):
        for _ in range(100):
            value = to_signed_int64(rng.getrandbits(64))
            segments = (
                range(offset, offset + width) for offset, width in simhash.SEGMENTS
            )
            bits = [
                bit
                for segment, count in zip(segments, flip_counts)
                for bit in rng.sample(segment, count)
            ]
            pairs.append((value, flip_bits(value, bits)))
    buckets = defaultdict(set)
    for value, bucket in simhash.assign_buckets(
        make_fingerprint_df(spark, set(sum(pairs, ())))
    ).collect():
        buckets[value].add(bucket)
    assert all(buckets[left] & buckets[right] for left, right in pairs)


@pytest.mark.parametrize(("chunk_rows", "max_distance"), [(1024, 4), (8, 4), (8, 2)])
def test_edges_connect_near_duplicates_even_in_skewed_buckets(
    spark, monkeypatch, set_conf, chunk_rows, max_distance
):
    monkeypatch.setattr(simhash, "CHUNK_ROWS", chunk_rows)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = random.Random(1)
    centres = [0, -1, to_signed_int64(rng.getrandbits(64))]
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randint(1, 6)))
        for centre in centres
        for _ in range(200)
    }
    roots = connected_components(
        simhash.find_spanning_edges(
            make_fingerprint_df(spark, fingerprints), max_distance
        )
    )
    groups = brute_force.cluster_fingerprints(fingerprints, max_distance)
    assert_same_rows(
        roots,
        [(value, min(group)) for group in groups for value in group - {min(group)}],
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(500), 500)
    edges = create_local_df(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node bigint, root bigint",
    )
    assert_same_rows(connected_components(edges), [(node, 0) for node in range(1, 500)])


def test_edge_case_groups_match_brute_force_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 300)
    groups = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (doc_id, to_signed_int64(value), root)
        for doc_id, value, root in brute_force.find_near_duplicates(
            make_edge_case_rows()
        )
    ]
    assert_same_rows(groups.drop("root"), expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *make_edge_case_rows(),
        (7, make_random_text(5, 3000)),
        (3, make_random_text(5, 3000).upper() + " and"),
        (200, make_random_text(5, 3000)),
    ]
    expected = {*make_edge_case_rows(), rows[-2]} - {(101, ""), (102, " \t\r\n")}
    result = simhash.drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(result, with_clashing_columns(documents(spark, expected)))


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 4"):
        simhash.find_spanning_edges(make_fingerprint_df(spark, []), max_distance=5)


def test_near_duplicates_still_share_a_bucket_after_subdivision(spark):
    flip_mask = " | ".join(
        f"shiftleft(1L, cast(pmod(xxhash64(id, {i}), 64) AS int))" for i in range(4)
    )
    pairs = spark.range(5000).selectExpr(
        "id", "xxhash64(id) AS one", f"xxhash64(id) ^ ({flip_mask}) AS other"
    )
    fingerprints = pairs.select(
        "id", explode(array("one", "other")).alias("fingerprint")
    )
    members = simhash.subdivide_buckets(
        simhash.assign_buckets(fingerprints.select("fingerprint"))
    ).join(fingerprints, "fingerprint")
    shared_buckets = (
        members.distinct().groupBy("id", "bucket").count().filter("count = 2")
    )
    assert shared_buckets.select("id").distinct().count() == 5000


def test_subdivision_separates_fingerprints_sharing_only_one_segment(spark):
    fingerprints = spark.range(4000).select(
        shiftleft(xxhash64("id"), simhash.SEGMENTS[0][1]).alias("fingerprint")
    )
    skewed_bucket = simhash.assign_buckets(fingerprints).filter("bucket = 0")
    sizes = [
        size
        for _, size in simhash.subdivide_buckets(skewed_bucket)
        .groupBy("bucket")
        .count()
        .collect()
    ]
    assert sum(sizes) == 5 * 4000 and sum(size**2 for size in sizes) < 0.03 * 4000**2
