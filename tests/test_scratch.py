"""Test the location and cleanup of materialized intermediate results."""

from types import SimpleNamespace

import pytest

from squadbook import DataFolder
from squadbook.jobs import queries
from squadbook.jobs.dimensions import load_dimensions
from squadbook.scratch import materialize, new_scratch_dir, scratch_scope, tidy
from tests.support import to_local_path


def folder_of(rows):
    return to_local_path(rows.inputFiles()[0]).parent


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert folder_of(materialized_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    outer_dir = folder_of(materialize(spark.range(3)))
    with scratch_scope():
        inner_dir = folder_of(materialize(spark.range(3)))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_load_cleans_up_scratch_dirs(spark, store, awkward_dir):
    scratch_root = folder_of(materialize(spark.range(1))).parent
    dirs_before = set(scratch_root.iterdir())
    load_dimensions(store, DataFolder(spark, awkward_dir))
    assert set(scratch_root.iterdir()) == dirs_before


def test_tidy_retains_only_result_dependencies_until_caller_scope_exits(spark):
    created_dirs = []

    @tidy
    def build_result():
        unused_df, source_df, subquery_df = (
            materialize(spark.range(1)) for _ in range(3)
        )
        created_dirs.extend(map(folder_of, (unused_df, source_df, subquery_df)))
        return source_df.select(subquery_df.scalar())

    with scratch_scope():
        assert build_result().collect() == [(0,)]
        assert [path.exists() for path in created_dirs] == [False, True, True]
    assert not any(path.exists() for path in created_dirs)


def test_dry_runs_clean_up_temporary_databases(spark, awkward_dir):
    databases_before = spark.sql("SHOW DATABASES").collect()
    assert queries.create_league_tables(spark, awkward_dir).count() == 9
    assert not queries.load_teams(spark, awkward_dir).isEmpty()
    assert spark.sql("SHOW DATABASES").collect() == databases_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(mock_session_without_checkpoint_dir(master), "rows")


def test_local_mode_falls_back_to_temp_dir():
    scratch_dir = new_scratch_dir(
        mock_session_without_checkpoint_dir("local[2]"), "rows"
    )
    assert to_local_path(scratch_dir).parents[1].is_dir()
