"""Tests for the folders and tables that let an interrupted job resume."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from isoclime.session import (
    build_session,
    cached,
    materialise,
    shared_folder,
    create_small_dataframe,
)
from isoclime.sources import batch_tables
from isoclime.sources.batch_tables import AppendTable, KeyedTable
from isoclime.sources.folders import Folder, new_work_folder
from tests.support import assert_same_rows, spark_setting, corrupt_parquet_files

SCHEMA = "key string, value long"


def make_failing_writer(spark):
    def write(path):
        Folder(spark, path).write_file("half", "written")
        raise InterruptedError

    return write


def test_ensure_skips_completed_stage(spark, folder):
    folder.ensure(lambda path: Folder(spark, path).write_file("part", "first"))
    folder.ensure(make_failing_writer(spark))
    assert folder.read_file("part") == "first"


def test_ensure_backs_up_partial_output_and_reruns_stage(spark, folder, tmp_path):
    with pytest.raises(InterruptedError):
        folder.ensure(make_failing_writer(spark))
    assert not folder.finished()
    folder.ensure(lambda path: Folder(spark, path).write_file("whole", "written"))
    assert folder.names() == ["_SUCCESS", "whole"]
    assert len(list(tmp_path.glob("_unfinished-*/half"))) == 1


def test_publish_is_atomic(spark, folder):
    with pytest.raises(InterruptedError):
        folder.publish(make_failing_writer(spark))
    assert not folder.exists()
    assert spark.read.parquet(folder.publish(spark.range(3).write.parquet)).count() == 3


def test_publish_does_not_overwrite_unrelated_folder(spark, folder):
    folder.write_file("precious", "keep me")
    with pytest.raises(FileExistsError):
        folder.publish(spark.range(3).write.parquet)
    assert folder.names() == ["precious"]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    materialised_df = materialise(spark.range(5))
    assert (
        materialised_df.count() == 5
        and set(checkpoint_dir.iterdir()) - existing_checkpoints
    )
    assert checkpoint_dir.is_relative_to(shared_dir)
    assert (
        Path(new_work_folder(spark, "job").path.removeprefix("file:")).parent
        == shared_dir
    )


def make_fake_session(default_fs: str, master: str) -> SimpleNamespace:
    java_context = SimpleNamespace(
        hadoopConfiguration=lambda: {"fs.defaultFS": default_fs}
    )
    spark_context = SimpleNamespace(
        master=master,
        _jsc=java_context,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _: None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_on_cluster_uses_default_fs_and_rejects_local_fs(master):
    assert shared_folder(make_fake_session("hdfs://store:8020", master)).startswith(
        "hdfs://store:8020/tmp/isoclime-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("file:///", master))


def test_streaming_defaults_do_not_override_cluster_config(spark):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in spark.conf.get(config_key)
    with spark_setting(spark, config_key, "chosen.Elsewhere"):
        assert build_session().conf.get(config_key) == "chosen.Elsewhere"


def test_cached_does_not_unpersist_already_cached_dataframe(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            assert df.storageLevel.useMemory
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_append_table_is_idempotent_and_ignores_incomplete_batches(spark, folder):
    table = AppendTable(folder, SCHEMA)
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(create_small_dataframe(spark, [("a", 1)], SCHEMA), 0)
    (folder / "batch=1").write_file("part-0.parquet", "cut off")
    assert_same_rows(table.read(), [("a", 1)])
    table.append(create_small_dataframe(spark, [("a", 1)], SCHEMA), table.next_batch())
    assert_same_rows(table.read(), [("a", 1), ("a", 1)])
    assert_same_rows(spark.read.parquet(folder.path), [("a", 1, 0), ("a", 1, 1)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 2)
    table, expected = KeyedTable(folder, SCHEMA, ["key"]), {}
    for batch in (
        {"a": 1, "b": 2},
        {"a": 3},
        {"b": None, "c": 4},
        {"d": None},
        {"b": 5, "a": None},
    ):
        changes = [(key, value, value is None) for key, value in batch.items()]
        table.upsert(
            create_small_dataframe(spark, changes, SCHEMA + ", deleted boolean")
        )
        expected |= batch
        assert_same_rows(
            table.read(), [(key, value) for key, value in expected.items() if value]
        )
    assert table.snapshots.batches() == [1, 3]


def test_key_lookup_prunes_partitions(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 3)
    table = KeyedTable(folder, SCHEMA, ["key"], part=F.length("key"))
    for batch in ([("a", 1), ("bb", 2)], [], [("c", 3)], [("a", 4), ("bb", 5)]):
        table.upsert(create_small_dataframe(spark, batch, SCHEMA))
    assert corrupt_parquet_files(folder, "part=2") == 3
    assert_same_rows(
        table.read(create_small_dataframe(spark, zip("ac"), "key string")),
        [("a", 4), ("c", 3)],
    )


def test_stale_upsert_does_not_overwrite_newer_row_or_restore_deleted_key(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SNAPSHOT", 1)
    table = KeyedTable(folder, SCHEMA, ["key"], sequence=["value"])
    table.upsert(
        create_small_dataframe(
            spark, [("a", 5, False), ("b", 5, True)], SCHEMA + ", deleted boolean"
        )
    )
    table.upsert(create_small_dataframe(spark, [("a", 4), ("b", 4)], SCHEMA))
    assert_same_rows(table.read(), [("a", 5)])
