"""Tests for the versioned table store and checkpoint materialization."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rosterlake.sources import store as store_module
from rosterlake.sources.scratch import materialize
from rosterlake.sources.store import Store
from tests.builders import make_df
from tests.comparing import sort_rows, collect_sorted_rows


def test_writes_are_not_visible_until_commit(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace_all({"a": spark.range(1), "b": spark.range(2)})
    assert "a" not in Store(spark, tmp_path)
    writer.commit(note="first")
    reader = Store(spark, tmp_path)
    assert (reader.read("a").count(), reader.read("b").count()) == (1, 2)
    assert reader.notes == {"note": "first"}


def test_earlier_versions_stay_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    v1_df = store.replace("numbers", spark.range(1))
    store.commit()
    store.append("numbers", spark.range(2))
    store.commit()
    assert (
        v1_df.count() == Store(spark, tmp_path, version=1).read("numbers").count() == 1
    )
    assert Store(spark, tmp_path).read("numbers").count() == 3


def test_conflicting_commit_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, tmp_path).notes == {"by": "first"}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="holds no table 'absent'"):
        Store(spark, tmp_path).read("absent")


@pytest.mark.parametrize("in_buckets", [False, True])
def test_upsert_replaces_rows_by_key(spark, tmp_path, request, in_buckets):
    if in_buckets:
        request.getfixturevalue("with_small_buckets")
    rng = random.Random(1)
    store, expected = Store(spark, tmp_path), {}
    # Small upserts accumulate as deltas; the upsert after the large one compacts them.
    for batch_size in (4000, 10, 10, 3000, 10, 10):
        changes = {
            key: [rng.random() for _ in range(rng.randrange(3))]
            for key in [0, *rng.sample(range(1, 5000), batch_size)]
        }
        expected.update(changes)
        rows = [(key, value) for key, values in changes.items() for value in values]
        keys_df = make_df(spark, "key int", zip(changes)).coalesce(1)
        updates_df = make_df(spark, "key int, value double", rows).coalesce(1)
        upserted_df = store.upsert("table", keys_df, updates_df)
        store.commit()
        assert collect_sorted_rows(upserted_df) == sort_rows(rows)
        assert collect_sorted_rows(Store(spark, tmp_path).read("table")) == sort_rows(
            (key, value) for key, values in expected.items() for value in values
        )


def test_small_upsert_reuses_existing_files(spark, tmp_path):
    store = Store(spark, tmp_path)
    base_df = store.replace("table", spark.range(1000))
    store.upsert("table", keys=base_df.where("id < 2"), rows=base_df.where("id < 1"))
    assert store.read("table").count() == 999
    assert set(base_df.inputFiles()) < set(store.read("table").inputFiles())


def test_small_upsert_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, with_small_buckets
):
    def upsert_ids(*ids):
        keys_df = make_df(spark, "id long", zip(ids))
        store.upsert("table", keys_df, keys_df)
        store.commit()
        return keys_df

    store = Store(spark, tmp_path)
    store.replace("table", spark.range(40_000))
    upsert_ids(*range(500))
    before = set(store.read("table").inputFiles())
    keys_df = upsert_ids(7, 50_000)
    after = set(store.read("table").inputFiles())
    assert len(before) > 60
    assert (
        len(after - before) <= 2
        and len(store.read_keys("table", keys_df).inputFiles()) <= 4
    )
    assert store.read("table").count() == 40_001
    unused_dirs = [
        urlparse(folder).path for folder in store.unused_folders(store.version)
    ]
    assert {
        file
        for file in before | after
        if any(f"{path}/" in file for path in unused_dirs)
    } == (before - after)


def test_compaction_limits_appended_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_FOLDERS", 3)
    store = Store(spark, tmp_path)
    for i in range(7):
        store.append("table", spark.range(i, i + 1, numPartitions=1))
        store.compact("table")
        assert (
            len({Path(file).parent for file in store.read("table").inputFiles()}) <= 3
        )
    assert collect_sorted_rows(store.read("table")) == list(zip(range(7)))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    for file in materialized_df.inputFiles():
        assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)
