import math
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from staywatch.errors import StaywatchError, StoreError
from staywatch.session import run_concurrently
from staywatch.sources import merged_table
from staywatch.sources.folder import Folder, Journal
from staywatch.sources.merged_table import MergedTable
from staywatch.sources.outputs import ensure_no_path_overlap
from staywatch.sources.scratch import materialize, scratch_root, scratch_scope
from staywatch.sources.store import ModelStore
from tests.builders import CANDIDATE_SCHEMA, TEXTS, model, record, table
from tests.comparison import assert_same_rows
from tests.conftest import Stopped


def test_journal_finds_latest_entry_and_rejects_stale_writes(spark, tmp_path):
    journal = Journal(Folder(spark, tmp_path), "log")
    assert journal.as_table("n int").count() == 0
    for entry_number in range(1, 10):
        stale_entry = journal.latest()
        assert (
            journal.append({"n": entry_number}) == journal.last_number() == entry_number
        )
    with pytest.raises(StoreError, match="another writer"):
        journal.amend(stale_entry, n=0)
    assert_same_rows(
        journal.as_table("n int"),
        [(entry_number, entry_number) for entry_number in range(1, 10)],
    )


def test_loads_model_by_version_run_id_or_latest(spark, store):
    old = model(spark, 3, run_id="../odd id", cats_tariff=TEXTS, w_market=1 / 3)
    new = model(spark, 8)
    store.import_models([new, old])
    store.import_models([old])
    reopened = ModelStore(spark, store.path)
    assert reopened.versions() == [3, 8]
    assert (reopened.load(), reopened.load(3), reopened.load(run_id="../odd id")) == (
        new,
        old,
        old,
    )


@pytest.mark.parametrize("which", [{}, {"version": 4}, {"run_id": "unknown"}])
def test_loading_missing_model_raises_store_error(store, which):
    with pytest.raises(StoreError, match="holds no"):
        store.load(**which)


def test_run_is_unversioned_until_registered_and_registration_is_idempotent(
    spark, store
):
    store.save_run(model(spark, run_id="trial"))
    assert store.versions() == [] and store.load(run_id="trial").version is None
    assert [store.register("trial", 10, 0.0) for _ in range(2)] == [1, 1]
    assert store.versions() == [1] and store.registration(1).test_accuracy == 0.0


def test_log_upserts_metrics_and_preserves_other_values(store):
    store.log("a", {"limit": math.inf}, {"accuracy": 0.5, "rows": 10})
    store.log("b", metrics={"accuracy": 0.6})
    store.log("a", metrics={"accuracy": None})
    expected = [
        ("a", "limit", math.inf),
        ("a", "accuracy", None),
        ("a", "rows", 10.0),
        ("b", "accuracy", 0.6),
    ]
    assert_same_rows(store.tracking().select("run_id", "name", "value"), expected)


def test_promotion_is_atomic_and_preserves_snapshot_isolation(
    spark, store, stop_before
):
    old_df = table(spark, [record(1), record(2)])
    new_df = table(
        spark,
        [record(7, total_charges=math.nan), record(8, total_charges=1.5)],
        CANDIDATE_SCHEMA,
    )
    store.promote(store.add_dataset(old_df))
    old_snapshot_df = store.current().records()
    stop_before(
        Folder,
        "publish_document",
        lambda folder, name, document: name.startswith("state/"),
    )
    with pytest.raises(Stopped):
        store.promote(store.add_dataset(new_df))
    assert_same_rows(store.current().records(), old_df)

    store.promote(store.add_dataset(new_df))
    assert_same_rows(store.current().records(), new_df)
    assert_same_rows(old_snapshot_df, old_df)

    files_before = set(Path(store.path).rglob("*"))
    store.promote(
        store.add_dataset(new_df.repartition(2).sortWithinPartitions(desc("row_id")))
    )
    assert set(Path(store.path).rglob("*")) == files_before


def test_expired_snapshot_can_be_added_again(spark, store):
    df = table(spark, [record(1)])
    store.add_dataset(df)
    shutil.rmtree(f"{store.path}/snapshots")
    assert_same_rows(store.add_dataset(df).records(), df)


def test_datasets_differing_only_in_null_position_get_distinct_names(spark, store):
    null_market = record(1, market=None, tariff="x")
    null_tariff = record(1, market="x", tariff=None)
    assert (
        store.add_dataset(table(spark, [null_market])).name
        != store.add_dataset(table(spark, [null_tariff])).name
    )


@pytest.mark.parametrize("rewritten_bytes", [merged_table.ALWAYS_REWRITTEN_BYTES, 0])
def test_merged_table_applies_each_batch_exactly_once(
    spark, tmp_path, monkeypatch, stop_before, rewritten_bytes
):
    monkeypatch.setattr(merged_table, "ALWAYS_REWRITTEN_BYTES", rewritten_bytes)
    sum_expr = F.sum("n").alias("n")
    totals = MergedTable(
        spark,
        tmp_path,
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(sum_expr),
    )
    assert totals.read().collect() == []
    increments_df = spark.range(2000).withColumn("n", lit(1))
    totals.merge(increments_df)
    large_files = set(totals.read().inputFiles())
    stop_before(Journal, "amend")
    with pytest.raises(Stopped):
        totals.merge(increments_df.limit(2), 0)
    merge_results = [
        totals.merge(increments_df.filter("id < 2"), batch_id)
        for batch_id in (0, 0, 1, 5000, 1, 5001)
    ]
    assert merge_results == [True, False, True, True, False, True]
    assert_same_rows(totals.read(), [(key, 5 if key < 2 else 1) for key in range(2000)])
    active_files = totals.read().inputFiles()
    assert (large_files <= set(active_files)) is (rewritten_bytes == 0)
    superseded_paths = totals.superseded_paths()
    assert superseded_paths and not any(
        path in file for path in superseded_paths for file in active_files
    )


def test_merged_table_deletes_only_superseded_parts_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "READER_GRACE_SECONDS", 0)
    previous_run, current_run = (
        MergedTable(spark, tmp_path, "id bigint", lambda df: df.distinct())
        for _ in range(2)
    )
    previous_run.merge(spark.range(1))
    previous_df = previous_run.read()
    for size in (2, 3, 4):
        current_run.merge(spark.range(size))
    assert (
        current_run.read().count(),
        previous_df.count(),
        len(current_run.superseded_paths()),
    ) == (4, 1, 1)


@pytest.mark.parametrize("target", ["in", "in/", "in/part", ".", "other/../in"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, target):
    ensure_no_path_overlap(spark, f"{tmp_path}/input", f"{tmp_path}/in")
    with pytest.raises(StaywatchError, match="overlaps"):
        ensure_no_path_overlap(spark, f"{tmp_path}/{target}", f"file://{tmp_path}/in")


def test_scratch_root_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StaywatchError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_scratch_scope_deletes_only_files_written_by_scope_and_its_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert scoped_df.count() == 3
    assert not any(Folder(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3
