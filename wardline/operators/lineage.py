"""Intermediate results that outlive lost executors.

They go to the folder the cluster names in ``spark.checkpoint.dir``. Only a local run
without that setting gets a temporary folder of its own; on a cluster its absence is an
error, since executors cannot read each other's local disks. Folders made here are
removed when the Python process ends, because lazy results may read them until then.
"""

from __future__ import annotations

import atexit
import gc
import tempfile
import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

_local = {}


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm

    def remove() -> None:
        with suppress(Exception):  # the session's JVM may be gone already
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)

    atexit.register(remove)


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the driver and all executors reach."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if "path" not in _local:
        _local["path"] = tempfile.mkdtemp(prefix="wardline-")
        _remove_at_exit(spark, _local["path"])
    return _local["path"]


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder on shared storage, removed when the Python process ends."""
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _remove_at_exit(spark, path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's results below the session's checkpoint folder, where they stay."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark))
        _remove_at_exit(spark, sc.getCheckpointDir())
    return sc.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and drop its lineage; partitions stay as they are."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back: smaller than a checkpoint,
    and later plans read only the columns they need. Rows may be dealt to partitions anew."""
    spark = df.sparkSession
    path = new_folder(spark, "saved")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished jobs.

    Spark drops them once its driver has collected the plans that wrote them as garbage, which may take
    long with a large heap; a job that writes several times its input calls this in between."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
