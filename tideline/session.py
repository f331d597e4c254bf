"""Session settings and the shared scratch area of a job.

Jobs that cut lineage or keep tables between runs write below the folder
that the cluster names in ``spark.checkpoint.dir``. The setting is read from
the running session; :func:`scratch_root` only supplies a local default when
it is unset, as in tests on one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

CLEAN_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tideline",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if unset."""
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not current:
        current = tempfile.mkdtemp(prefix="tideline-ckpt-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_root(spark: SparkSession) -> str:
    """Root of the shared scratch area: the configured checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = ensure_checkpoint_dir(spark)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path for one run of a job under the shared scratch area."""
    root = scratch_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, what a write shuffled leaves the disk as soon as the write ends, not when the driver next collects garbage."""
    before = spark.conf.get(CLEAN_SHUFFLES_KEY, None)
    spark.conf.set(CLEAN_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES_KEY)
        else:
            spark.conf.set(CLEAN_SHUFFLES_KEY, before)
