"""Session-level settings: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SMALL_BATCH_TASKS, STATE_RECORDS = 12, 1 << 24


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local session without that setting gets a fresh folder of its own,
    and the setting is then recorded in the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a ledger table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new streaming query: the session's shuffle partitions.

    The first start fixes the number in the checkpoint, so a cluster's current size
    doesn't count. A local session never grows and gets at most two per core.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if not spark.sparkContext.master.startswith("local"):
        return configured
    return max(1, min(configured, 2 * spark.sparkContext.defaultParallelism))


def small_batch_partitions(spark: SparkSession, records: int) -> int:
    """State partitions for a job that works off ``records`` log records in many small micro-batches.

    Every micro-batch commits each partition's state, however little changed in it, so a few
    partitions do until their state grows large.
    """
    return min(default_state_partitions(spark), max(SMALL_BATCH_TASKS, -(-records // STATE_RECORDS)))


@contextmanager
def stream_settings(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries inside this block with RocksDB state and
    ``partitions`` state partitions.

    A micro-batch stores only what it changed; whole snapshots follow in the background.
    Rows of the state aren't counted, as that takes a further lookup for each update.
    A query copies the session's settings when it starts and its checkpoint
    records them, so the session's own values are restored right after.
    """
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions or default_state_partitions(spark)),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
