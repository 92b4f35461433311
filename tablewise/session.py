"""Session construction and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle sizes at run time,
# and splits skewed join partitions (one country or company can hold a large share of the rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows of the dense-vector helper are 692 doubles wide; smaller Arrow batches bound the
    # memory of a Python worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # De-duplication and window state stays on disk instead of the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove reliable-checkpoint files once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tablewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the adaptive-execution defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs that cut lineage or keep streaming state write below it, so on a cluster it must be
    storage that every executor and a restarted driver can reach, and it must be set. Only in
    local mode, where driver and executors share one machine, an unset folder is replaced by a
    fresh temporary one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of one job.

    It is removed when the application ends, as results may be read from it until then."""
    own = f"{checkpoint_root(spark)}/tablewise-{purpose}-{uuid.uuid4().hex[:12]}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{own}/data"
