"""Test that intermediate results are written only to the session's shared folder."""

from unittest.mock import Mock

import pytest

from kerbstone.errors import NoSharedFolderError
from kerbstone.session import run_in_parallel
from kerbstone.toolkit import files, workspace


def session(master, shared_folder=None):
    """Return a mock SparkSession, since a test cannot start a second SparkContext."""
    spark = Mock()
    spark.conf.get.return_value = shared_folder
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_config_is_optional_only_in_local_mode():
    assert (
        workspace.get_shared_folder(session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert workspace.get_shared_folder(session("local[2]")).startswith("file:")
    with pytest.raises(NoSharedFolderError):
        workspace.get_shared_folder(session("yarn"))


def test_materialised_dataframe_is_read_from_shared_folder(spark):
    df = workspace.materialised(spark.range(3))
    shared_folder = files.qualify_path(spark, workspace.get_shared_folder(spark))
    assert df.count() == 3
    assert {
        files.qualify_path(spark, file).startswith(shared_folder)
        for file in df.inputFiles()
    } == {True}


def test_scratch_folder_is_removed_on_error(spark):
    with pytest.raises(InterruptedError), workspace.scratch_folder(
        spark, "test"
    ) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise InterruptedError
    assert not files.exists(spark, folder)
    assert files.exists(spark, workspace.get_shared_folder(spark))


def test_intermediates_are_deleted_on_context_exit_unless_kept(spark):
    def is_stored(df):
        return files.exists(spark, files.list_input_files(df)[0])

    with workspace.intermediates(spark):
        with workspace.intermediates(spark) as keep:
            (intermediate_df,) = run_in_parallel(
                spark, workspace.materialised, [spark.range(3)]
            )
            result_df = keep(intermediate_df)
        assert is_stored(result_df) and not is_stored(intermediate_df)
    assert not is_stored(result_df)
