"""Session helpers: building a session, the shared checkpoint folder, scratch space.

Lineage is cut with reliable ``checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``. Scratch output (round trips, intermediate files) goes to a
fresh subfolder of that same shared folder, never to a machine-local temp folder.
Only a local-mode session without the setting gets a private temp folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "linkrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with settings suited to the graph jobs.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed join partitions and turns small joins into broadcasts after measuring
    them at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (revision dedup keys, current revision per title) grows
        # with the feed; RocksDB keeps it off the JVM heap and on local disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a missing setting there is an error rather than a
    silent fallback to a folder that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so iterations can cut lineage reliably")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's files."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/scratch/{label}-{uuid.uuid4().hex}"
