"""Test that multi-table commits are atomic and that scratch tables stay in the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tallyline.plans.database.maintenance import compact_tables
from tallyline.sources.files import Folder
from tallyline.sources.scratch import materialize, scratch_scope, get_shared_folder
from tallyline.sources.snapshots import Change, SnapshotStore
from tests.builders import product
from tests.support import index_by_key, make_data


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    store.commit(Change(replace={"a": spark.range(1)}, append={"b": spark.range(2)}))
    with pytest.raises(PySparkException):
        store.commit(
            Change(
                replace={"a": spark.range(5)},
                append={"b": spark.range(5).filter("assert_true(id < 4) IS NULL")},
            )
        )
    for reader in (store, SnapshotStore(spark, tmp_path)):
        assert (reader.version, reader.read("a").count(), reader.read("b").count()) == (
            1,
            1,
            2,
        )

    store.commit(Change(replace={"a": spark.range(5)}, append={"b": spark.range(5)}))
    reader = SnapshotStore(spark, tmp_path)
    assert (reader.version, reader.read("a").count(), reader.read("b").count()) == (
        2,
        5,
        7,
    )


def test_uncommitted_append_is_never_visible(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, tmp_path)
    store.commit(Change(append={"a": spark.range(1)}))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_version", Mock(side_effect=OSError))
        store.commit(Change(append={"a": spark.range(10)}))
    assert SnapshotStore(spark, tmp_path).read("a").count() == 1
    SnapshotStore(spark, tmp_path).commit(Change(append={"a": spark.range(100)}))
    assert SnapshotStore(spark, tmp_path).read("a").count() == 101


def test_upsert_replaces_all_rows_per_key_and_survives_compaction(spark, tmp_path):
    def make_df(*rows: tuple):
        return spark.createDataFrame(list(rows), "id int, value string")

    store = SnapshotStore(spark, tmp_path)
    store.commit(
        Change(
            replace={"a": make_df((1, "kept"), (2, "old"), (2, "old too"))},
            marks={"stream": 2},
        )
    )
    for updates_df in (
        make_df((2, "newer"), (3, "new")),
        make_df((2, "newest"), (2, "newest too")),
    ):
        store.commit(Change.upsert("a", updates_df))
    expected = {"kept": 1, "newest": 2, "newest too": 2, "new": 3}
    assert index_by_key(
        compact_tables(spark, tmp_path), "table_name", "files_after"
    ) == {"a": 1}
    for reader in (store, SnapshotStore(spark, tmp_path)):
        assert index_by_key(
            reader.read("a"), "value", "id"
        ) == expected and reader.marks == {"stream": 2}


def test_manifest_size_does_not_grow_with_appends(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    for batch_id in range(9):
        store.commit(Change(append={"a": spark.range(1)}, marks={"stream": batch_id}))
    first_size, *later_sizes = (
        manifest.stat().st_size
        for manifest in sorted(tmp_path.glob("_snapshots/*.json"))
    )
    assert max(later_sizes) <= first_size
    assert (store.read("a").count(), store.read("a", after_write=7).count()) == (9, 2)


def test_append_references_seed_data_without_copying(spark, tmp_path):
    store = SnapshotStore(
        spark,
        tmp_path / "out",
        make_data(tmp_path / "data", products=[product(1), product(2)]),
    )
    store.commit(Change(append={"products": store.read("products").limit(1)}))
    assert (
        SnapshotStore(spark, tmp_path / "out", make_data(tmp_path / "later"))
        .read("products")
        .count()
        == 3
    )
    assert spark.read.parquet(f"{tmp_path}/out/products/*").count() == 1


def test_seeded_store_does_not_modify_source_store(spark, tmp_path):
    SnapshotStore(spark, tmp_path / "a").commit(Change(append={"t": spark.range(1)}))
    SnapshotStore(spark, tmp_path / "b", tmp_path / "a").commit(
        Change(append={"t": spark.range(10)})
    )
    SnapshotStore(spark, tmp_path / "a", tmp_path / "b").commit(
        Change(append={"t": spark.range(100)})
    )
    assert [
        SnapshotStore(spark, tmp_path / folder).read("t").count() for folder in "ab"
    ] == [101, 11]


def test_stale_store_keeps_its_snapshot_and_cannot_overwrite_newer_version(
    spark, tmp_path
):
    SnapshotStore(spark, tmp_path).commit(Change(replace={"a": spark.range(1)}))
    stale_store = SnapshotStore(spark, tmp_path)
    SnapshotStore(spark, tmp_path).commit(Change(replace={"a": spark.range(2)}))
    assert stale_store.read("a").count() == 1
    with pytest.raises(FileExistsError):
        stale_store.commit(Change(replace={"a": spark.range(3)}))
    assert SnapshotStore(spark, tmp_path).read("a").count() == 2


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_scratch_scope_removes_only_its_own_tables(spark):
    def materialize_to_file(df) -> Path:
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    outer_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(1))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not scoped_file.exists()
