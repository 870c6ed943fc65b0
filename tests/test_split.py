import hashlib
import math

import pytest
from pyspark.sql.functions import lit

from staywatch.layout import SUBSCRIBER
from staywatch.operators import split
from staywatch.operators.split import TEST, TRAIN, exact_split, stable_split
from staywatch.plans.preparation import write_splits
from tests.builders import make_learnable_records, record, write_parquet


def get_lowest_hash_keys(keys, count, seed=42):
    return set(
        sorted(
            keys,
            key=lambda key: hashlib.md5(f"{seed}|split|{key}".encode()).hexdigest(),
        )[:count]
    )


def get_test_split_keys(df, **options):
    return {row.id for row in exact_split(df, "id", **options).side(df, TEST).collect()}


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (10, 2), (11, 3), (15, 3), (1500, 300)]
)
def test_exact_split_holds_out_lowest_20_percent_by_hash(spark, size, expected):
    assert get_test_split_keys(
        spark.range(size).repartition(3)
    ) == get_lowest_hash_keys(range(size), expected)


def test_exact_split_refines_cutoff_when_too_many_rows_share_hash_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr(split, "SORTED_DIGESTS", 2)
    monkeypatch.setattr(split, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(split, "BANDS_PER_DOUBLING", 0.1)
    assert get_test_split_keys(
        spark.range(3000), test_share=0.07, seed=5
    ) == get_lowest_hash_keys(range(3000), 210, seed=5)
    with pytest.raises(ValueError, match="unique key"):
        exact_split(spark.range(10).select(lit(1).alias("id")), "id")


def test_stable_split_assignment_is_independent_of_other_rows(spark):
    small, large = (
        dict(spark.range(size).select("id", stable_split("id")).collect())
        for size in (100, 10_000)
    )
    assert small.items() <= large.items()
    assert abs(list(large.values()).count(TEST) - 2000) <= 2 * math.sqrt(10_000)


def test_write_splits_aligns_features_with_labels_and_overwrites_on_rerun(
    spark, tmp_path
):
    output_path = str(tmp_path / "splits")
    write_splits(
        spark,
        write_parquet(
            tmp_path / "old.parquet", make_learnable_records(30, first_id=500)
        ),
        output_path,
    )
    rows = [
        *make_learnable_records(48),
        record(49, tenure=None),
        record(50, churn="yes"),
    ]
    splits = write_splits(
        spark, write_parquet(tmp_path / "new.parquet", rows), output_path
    )
    test_keys = get_lowest_hash_keys(range(1, 51), 10)
    for split_name, keys in {
        TEST: test_keys,
        TRAIN: set(range(1, 51)) - test_keys,
    }.items():
        assert splits.features(split_name).columns == ["row_id", *SUBSCRIBER.features]
        assert {
            row.row_id
            for row in spark.read.parquet(f"{output_path}/split={split_name}").collect()
        } == keys
        expected_labels = {
            key: ["No", "Yes", "yes"].index(rows[key - 1]["churn"]) + 1 for key in keys
        }
        assert dict(splits.labels(split_name).collect()) == expected_labels
    assert dict(splits.unusable().drop("split").collect()) == {
        49: "incomplete",
        50: "unlabelled",
    }
