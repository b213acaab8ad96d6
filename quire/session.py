"""Session settings and the shared working folder of a job.

Jobs write intermediate and output tables under one folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local session without that setting gets a fresh scratch folder of its
own, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution re-plans
# joins and partition counts from the real shuffle sizes and splits skewed
# join partitions; the session time zone keeps date parts stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for large inputs. Partitions target a few hundred megabytes after
# adaptive coalescing; streaming state lives in RocksDB, off the JVM heap,
# because de-duplication state grows with the feed.
SCALE_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply the settings the jobs are tuned for to a running session.

    ``shuffle_partitions`` is the starting number of shuffle partitions; size
    it to the largest shuffled input divided by the advisory partition size
    (adaptive execution then merges small partitions).
    """
    for key, value in SCALE_CONF.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "quire") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Spark removes the checkpoint files it wrote once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir``; that value is used as is.
    Only a local session where it is unset gets a new scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for job outputs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quire-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/quire/{job}/run-{uuid.uuid4().hex}"
