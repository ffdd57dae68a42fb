from types import SimpleNamespace

import pytest

from cohortcast.workspace import (
    SHARED_DIR_CONFIG_KEY,
    exists,
    materialize,
    resolve_output_dir,
    create_scratch_dir,
    scratch_scope,
    get_shared_root,
)
from tests.support import session_settings


def test_intermediate_tables_and_default_outputs_use_shared_dir(spark, tmp_path):
    get_shared_root(spark)
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_settings), session_settings(
        spark, {SHARED_DIR_CONFIG_KEY: tmp_path}
    ):
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )
        assert resolve_output_dir(spark, None).startswith(str(tmp_path))
        assert resolve_output_dir(spark, None) != resolve_output_dir(spark, None)


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_removes_only_its_own_dirs(spark):
    existing_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        scoped_dir = create_scratch_dir(spark)
        assert exists(spark, scoped_dir)
    assert exists(spark, existing_dir) and not exists(spark, scoped_dir)
