"""Session helpers for running the jobs outside a managed cluster."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution (runtime
# broadcast of small aggregates, partition coalescing, skew-join splitting),
# zone-free timestamps, and checkpoints that go when no DataFrame needs them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cadence") -> SparkSession:
    """A local session with the recommended settings (for development and tests)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by spark.checkpoint.dir.

    A local session without the setting gets a fresh temporary folder, recorded in the session so that later
    calls agree.  On a cluster the setting is required: executors can't share a machine's own folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="cadence-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed now and read back from the shared checkpoint folder: survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _store_of(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's intermediate output; it goes when the session ends."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{os.getpid()}-{os.urandom(6).hex()}")
    store, place = _store_of(spark, path)
    store.mkdirs(place)
    store.deleteOnExit(place)
    return path


def discard(spark: SparkSession, scratch: str, part: str) -> None:
    """Delete a part of a folder that scratch_dir() has made, once nothing reads it any more."""
    store, place = _store_of(spark, os.path.join(scratch, part))
    store.delete(place, True)
