"""Tests that output folders are written atomically, never overwritten and isolated per job."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from glyphmeans.errors import FolderInUseError
from glyphmeans.session import preferred_settings
from glyphmeans.sources.folders import Folder, prepare_job_folder, get_checkpoint_folder
from glyphmeans.sources.scratch import ScratchScope, materialise


def ids(folder: Folder) -> list[int]:
    return sorted(row.id for row in folder.read("id bigint").collect())


def test_write_once_does_not_overwrite(spark, output):
    table = Folder(spark, output)
    assert ids(table) == []
    table.write_once(spark.range(2))
    table.write_once(spark.range(5))
    assert ids(table) == [0, 1]


def test_glob_characters_in_path_are_treated_literally(spark, output):
    table = Folder(spark, output) / "run [1] {a,b}*"
    table.write_once(spark.range(2))
    assert ids(table) == [0, 1]


def test_failed_write_leaves_no_visible_output_and_can_be_retried(spark, output):
    table = Folder(spark, output) / "table"
    failing_df = spark.range(0, 4, 1, 1).filter(
        isnull(assert_true(col("id") < 3, "on purpose"))
    )
    with pytest.raises(Exception, match="on purpose"):
        table.write_once(failing_df)
    assert Folder(spark, output).names() == []
    table.write_once(spark.range(2))
    assert ids(table) == [0, 1]


def test_only_missing_partitions_are_added(spark, output):
    table = Folder(spark, output)
    table.add_partitions(spark.range(2).withColumn("k", col("id")), "k")
    table.add_partitions(spark.range(11, 13).withColumn("k", col("id") - 10), "k")
    assert table.partitions("k") == ["0", "1", "2"]
    assert ids(table) == [0, 1, 12]


def test_job_folder_rejects_changed_settings_or_input(spark, tmp_path, output):
    source = tmp_path / "input.txt"
    source.write_text("first")
    prepare_job_folder(spark, output, "job", [str(source)], k=2)
    prepare_job_folder(spark, output, "job", [str(source)], k=2)
    with pytest.raises(FolderInUseError):
        prepare_job_folder(spark, output, "job", [str(source)], k=3)
    source.write_text("second")
    with pytest.raises(FolderInUseError):
        prepare_job_folder(spark, output, "job", [str(source)], k=2)


def test_folder_with_unrelated_files_is_rejected_and_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FolderInUseError):
        prepare_job_folder(spark, str(tmp_path), "job")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_job_folder_defaults_to_unique_checkpoint_subfolder(spark):
    first, second = (
        Path(prepare_job_folder(spark, None, "job").path) for _ in range(2)
    )
    assert first != second
    assert first.parent == second.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_cleans_up_tables_on_error(spark):
    checkpoint_folder = get_checkpoint_folder(spark)
    initial_names = set(checkpoint_folder.names())
    with pytest.raises(ZeroDivisionError), ScratchScope() as scratch:
        result = materialise(scratch.save(spark.range(3)))
        assert len(set(checkpoint_folder.names()) - initial_names) == 2
        raise ZeroDivisionError
    assert len(set(checkpoint_folder.names()) - initial_names) == 1
    assert result.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_preferred_settings_respect_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with preferred_settings(spark, {user_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
