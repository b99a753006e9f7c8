"""Spark session defaults and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate
tables do so under the folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage; it is read from the session.  Only a local session without the
setting gets a fresh temporary folder, so tests and local runs work
without configuration.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    # Times in the feed are UTC; labels and casts are formatted in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large keyed state (current state, dedupe by position) lives in RocksDB.
    STATE_STORE: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rowtide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder.  A local session without one
    gets a new temporary folder; a cluster session without one is an
    error, because a machine-local folder would not survive the loss of
    an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or stage tables")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the working folder for one run of a job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_by_value(*functions) -> None:
    """Serialise the modules of ``functions`` by value when Spark sends them to
    Python workers, so the workers need not import those modules (for example
    a sender defined in a job script or a package not installed there)."""
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        if module is not None and module.__name__ not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state in RocksDB.

    ``transformWithState`` needs it, and a session that was not built here may keep state in
    Spark's default store, which can't hold it.  The session has its own setting again afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True if a table of format ``fmt`` can be read at ``path``."""
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException:
        return False
    return True


__all__ = ["build_session", "work_dir", "run_dir", "local_path", "table_exists", "ship_by_value",
           "keyed_state",
           "DEFAULT_CONF"]
