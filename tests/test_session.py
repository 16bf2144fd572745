"""Tests for scratch directories, scoped session settings and concurrent jobs."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from creditmart.session import use_default_settings, run_concurrently, new_scratch_dir
from tests.tables import override_settings


def test_scratch_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    with override_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_scratch_dir(spark, "rows").startswith(f"{tmp_path}/rows-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(conf={}, sparkContext=fake_context), "rows")


def test_defaults_respect_user_settings_and_persist_until_last_context_exits(spark):
    defaults = {"demo.open": "default", "demo.chosen": "default"}
    with override_settings(spark, {"demo.chosen": "own"}), ExitStack() as stack:
        with use_default_settings(spark, defaults):
            stack.enter_context(use_default_settings(spark, defaults))
        assert [spark.conf.get(key) for key in defaults] == ["default", "own"]
        stack.close()
        assert [spark.conf.get(key, None) for key in defaults] == [None, "own"]


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
