"""Tests for the I/O and shuffle behaviour of CSV jobs. The long random strings are synthetic."""

import random
import re
from itertools import product
from pathlib import Path

import pytest

from staywatch.layout import SUBSCRIBER
from staywatch.operators import categories, lookup
from staywatch.operators.id_set import IS_MEMBER, SMALLER_MEMBERS, IdSet
from staywatch.operators.perturbation import Perturbation, perturb
from staywatch.operators.split_table import encode_and_split
from staywatch.plans import preparation
from staywatch.plans.preparation import write_perturbed, write_splits
from staywatch.sources.csv_files import read_csv, write_csv
from staywatch.sources.scratch import scratch_path, scratch_scope
from staywatch.sources.snapshots import read_snapshot
from tests.builders import column, record, table
from tests.comparison import assert_same_rows
from tests.test_csv import HEADER, LINE, MULTILINE_VALUES, write_multiline_csv


def folder_bytes(folder):
    return sum(path.stat().st_size for path in folder.rglob("part-*"))


def bytes_read(spark):
    """Return the total bytes the local Spark session has read from files so far."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_perturbation_materializes_records_and_values_once_each(spark, tmp_path):
    df = table(
        spark,
        [
            record(n, tariff=random.Random(n).randbytes(2500).hex())
            for n in range(1, 300)
        ],
    )
    write_csv(df.drop("row_id"), tmp_path / "source")
    with scratch_scope(spark):
        write_perturbed(spark, tmp_path / "source", tmp_path / "target", as_csv=True)
        assert folder_bytes(
            Path(scratch_path(spark, "any")).parent
        ) < 2.5 * folder_bytes(tmp_path / "source")


def test_reassembles_and_numbers_records_without_shuffle_when_partition_size_changes(
    spark, set_conf, tmp_path, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.files.maxPartitionBytes", "30000")
    write_multiline_csv(tmp_path / "a.csv", range(1, 1200))
    with (tmp_path / "a.csv").open("a") as file:
        file.write("\n\n")
    write_multiline_csv(tmp_path / "b.csv", range(1200, 1500))
    df = read_snapshot(spark, tmp_path, single_pass=True).records
    set_conf("spark.sql.files.maxPartitionBytes", "7000")
    df.explain()
    assert not re.search(r"(?<!Broadcast)Exchange ", capsys.readouterr().out)
    assert_same_rows(
        df,
        table(
            spark, [record(n, tariff=MULTILINE_VALUES[n % 5]) for n in range(1, 1500)]
        ),
    )


def test_files_are_scanned_once_each_for_counting_validation_and_parsing(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *[LINE] * 20_000, "", *[LINE] * 20_000])
    )
    write_multiline_csv(tmp_path / "b.csv", range(3))
    bytes_before = bytes_read(spark)
    read_snapshot(spark, tmp_path)
    assert (
        round((bytes_read(spark) - bytes_before) / (tmp_path / "a.csv").stat().st_size)
        == 3
    )


def test_train_and_test_csv_writes_use_partition_pruning(
    spark, tmp_path, monkeypatch, set_conf, capsys
):
    written_dfs = {}

    def spy_write_csv(df, path):
        written_dfs[Path(path).name] = df
        write_csv(df, path)

    monkeypatch.setattr(preparation, "write_csv", spy_write_csv)
    set_conf("spark.sql.maxConcurrentOutputFileWriters", "1")
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *[LINE] * 50]))
    write_splits(spark, tmp_path / "a.csv", tmp_path / "splits", as_csv=True)
    for split, part in product(["train", "test"], ["features", "labels"]):
        written_dfs[f"{split}_{part}"].explain()
        assert re.search(
            rf"PartitionFilters: \[[^]]*split#\d+ = {split}", capsys.readouterr().out
        )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "1"


def test_csv_splits_preserve_duplicates_and_nulls_and_overwrite_even_when_empty(
    spark, tmp_path
):
    records = [
        record(1),
        record(2),
        record(3, **dict.fromkeys(SUBSCRIBER.columns)),
        record(4, tariff="None"),
    ]
    for row_count, test_fraction in [(4, 0.5), (3, 0), (0, 0.5)]:
        df = table(spark, records[:row_count])
        write_csv(df.coalesce(1).drop("row_id"), tmp_path / "source")
        result = write_splits(
            spark,
            tmp_path / "source",
            tmp_path / "splits",
            test_share=test_fraction,
            as_csv=True,
        )
        expected_df = encode_and_split(df, test_share=test_fraction).rows
        assert result.rows.dtypes == expected_df.dtypes
        assert_same_rows(result.rows, expected_df)
        encoded_df = expected_df.drop("split")
        assert_same_rows(
            read_csv(spark, tmp_path / "splits" / "encoded", encoded_df.schema),
            encoded_df,
        )
        assert read_csv(spark, tmp_path / "splits" / "test_labels").columns == [
            "row_id",
            "churn",
        ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("members", [[], [1500, 1501, 1501, 6143]])
def test_id_set_without_gaps_counts_smaller_members_for_any_id(
    spark, monkeypatch, broadcast_bytes, members
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    id_set = IdSet(column(spark, members, "bigint"), "x", without_gaps=True)
    counts_df = id_set.locate(spark.range(9000), "id").select("id", SMALLER_MEMBERS)
    assert sorted(counts_df.collect()) == [
        (n, sum(member < n for member in set(members))) for n in range(9000)
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_id_set_membership_and_rank_across_words_and_blocks(
    spark, monkeypatch, many_partitions, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    members = sorted({0, 63, 64, *range(900, 2200), *range(5000, 9000, 7), 2**40 + 63})
    probe_df = column(spark, [*range(10_000), 2**40, 2**40 + 63], "bigint")
    rows = (
        IdSet(column(spark, members * 2, "bigint"), "x").locate(probe_df, "x").collect()
    )
    assert len(rows) == 10_002
    assert sorted(
        (row[SMALLER_MEMBERS], row.x) for row in rows if row[IS_MEMBER]
    ) == list(enumerate(members))


def test_perturb_sorts_by_key_with_in_memory_broadcast_and_shuffle_lookups(
    spark, monkeypatch, many_partitions
):
    string_exprs = (
        "string(id) AS shuffled",
        "string(id % 20) AS broadcast",
        "string(id % 2) AS listed",
    )
    df = spark.range(500).selectExpr(
        "id * 7919 % 500 AS key", "string(id / 4) AS bill", *string_exprs
    )
    settings = Perturbation(fractional=["bill"], whole=[])
    expected = perturb(df, "key", settings).orderBy("key").collect()
    monkeypatch.setattr(categories, "LISTED_BYTES", 500)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 5000)
    assert perturb(df, "key", settings, in_key_order=True).collect() == expected
