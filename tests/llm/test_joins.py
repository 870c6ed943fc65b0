import re

import pytest
from pyspark.sql.functions import col, count_if

from staywatch.llm import joins
from staywatch.llm.key_filter import BLOCK_BITS, BloomFilter
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.texts import documents

BLOCK_BYTES = BLOCK_BITS // 8
MARKS_BY_KEY = {None: -1, **{key: key + 1 for key in range(0, 600, 3)}}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, BLOCK_BYTES, 0])
def test_all_join_strategies_return_same_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(key, f"text {key}") for key in [None, 3, 3, 4, *range(100)]]
    lookup_df = create_local_df(spark, MARKS_BY_KEY.items(), "doc_id int, mark int")
    expected_by_join_type = {
        "inner": [
            (*row, MARKS_BY_KEY[row[0]]) for row in rows if row[0] in MARKS_BY_KEY
        ],
        "left": [(*row, MARKS_BY_KEY.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in MARKS_BY_KEY],
        "left_anti": [row for row in rows if row[0] not in MARKS_BY_KEY],
    }
    for how, expected in expected_by_join_type.items():
        assert_same_rows(
            joins.join_to_texts(documents(spark, rows), lookup_df, ["doc_id"], how),
            expected,
        )


@pytest.mark.parametrize(
    ("how", "scans"), [("inner", 1), ("left", 2), ("left_anti", 2)]
)
def test_rows_rejected_by_bloom_filter_bypass_shuffle_join(
    spark, monkeypatch, capsys, how, scans
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", BLOCK_BYTES)
    lookup_df = create_local_df(spark, MARKS_BY_KEY.items(), "id bigint, mark int")
    joins.join_to_texts(spark.range(1000), lookup_df, ["id"], how).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("ShuffledHashJoin|SortMergeJoin", plan)),
        plan.count("Range ("),
    ) == (1, scans)


@pytest.mark.parametrize(
    ("max_bytes", "passing_share"), [(2**20, 0.01), (3 * BLOCK_BYTES, 0.15)]
)
def test_bloom_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bytes, passing_share
):
    bloom_filter = BloomFilter.of(spark.range(20_000), 20_000, max_bytes)
    candidates, rejected = bloom_filter.split(spark.range(220_000))
    true_pos, false_pos = candidates.agg(
        count_if(col("id") < 20_000), count_if(col("id") >= 20_000)
    ).first()
    assert (
        true_pos == 20_000
        and false_pos < passing_share * 200_000
        and rejected.count() == 200_000 - false_pos
    )
    assert sum(len(bitmap) for _, bitmap in bloom_filter.bitmaps.collect()) <= max_bytes


def test_empty_bloom_filter_rejects_all_rows(spark):
    candidates, rejected = BloomFilter.of(spark.range(0), 0, 2**20).split(
        spark.range(100)
    )
    assert (candidates.count(), rejected.count()) == (0, 100)


def test_bloom_filter_is_not_built_when_keys_exceed_capacity(spark):
    assert BloomFilter.of(spark.range(BLOCK_BITS), BLOCK_BITS, BLOCK_BYTES) is None
