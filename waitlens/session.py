"""Session settings and the shared work folder.

Every job works on instants in UTC and derives park-local calendars from an
explicit zone column, so the session time zone must be UTC whatever the caller
configured. Jobs that persist intermediate tables (replays, streams) put them
under the cluster's ``spark.checkpoint.dir``, which must be a shared file
system on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "waitlens",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so Spark sizes broadcasts and shuffle
    partitions from runtime statistics and splits skewed join partitions.
    Streaming state (seen responses, hourly aggregates) lives in RocksDB, on
    local disk and in the checkpoint, not in the JVM heap. Checkpointed
    intermediate results are removed once no longer referenced, so a
    long-running stream does not accumulate them.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (instants are stored and compared in UTC).

    Also lets landed JSON objects repeat a key, as JSON allows: the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh private folder (and the setting is filled in), so a
    cluster job never falls back to a machine-local path.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, GCS) before running jobs that keep state"
        )
    root = tempfile.mkdtemp(prefix="waitlens-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run.

    It goes when the session's JVM ends, since results may be read from it until then.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()
