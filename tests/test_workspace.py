from pathlib import Path
from types import SimpleNamespace

import pytest

from docfill.session import session_defaults
from docfill.workspace import materialize, scratch_scope, shared_folder


def make_stub_session(master, checkpoint_dir=None):
    """Build a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert shared_folder(make_stub_session("yarn", "hdfs:///work/")) == "hdfs:///work"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_shared_folder_reuses_temp_dir_in_local_mode():
    session = make_stub_session("local[2]")
    assert shared_folder(session) == shared_folder(session)


def test_materialized_df_reads_from_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_session_defaults_preserve_existing_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.docfill.example"
    with session_defaults(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_scratch_scope_removes_only_data_materialized_in_scope(spark):
    def input_file_exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(1), "before")
    with scratch_scope():
        scoped_df = materialize(outer_df, "within")
        assert input_file_exists(scoped_df)
    assert (
        input_file_exists(outer_df)
        and not input_file_exists(scoped_df)
        and input_file_exists(materialize(outer_df, "after"))
    )
