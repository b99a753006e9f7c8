"""Session helpers: working folder, run folders, table checks, shipping."""

from __future__ import annotations

import os

from rowtide import session
from rowtide.session import local_path, run_dir, table_exists, work_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = work_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/") + "/job-")


def test_table_exists(spark, scratch):
    path = os.path.join(scratch, "t")
    assert not table_exists(spark, path)
    spark.range(3).write.parquet(path)
    assert table_exists(spark, path)


def test_local_path_strips_the_scheme():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"


def test_ship_by_value_registers_the_module():
    from pyspark import cloudpickle

    def sender(body, timeout):
        return 200

    session.ship_by_value(sender, local_path)
    assert cloudpickle.loads(cloudpickle.dumps(local_path))("file:/a") == "/a"
