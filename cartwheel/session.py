"""Session defaults and the shared work folder for stored intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "cartwheel-work"


def build_session(master: str | None = None, app_name: str = "cartwheel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC session time, adaptive execution with skew-join handling, and Arrow for
    the few pandas steps.  Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streams that drop copies keep every id; this store holds them on disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``.

    About one partition per ``target_bytes`` of input, so each shuffle
    partition fits an executor's memory; adaptive execution then coalesces
    the small ones.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for stored tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one (or the parent of
    a checkpoint folder already set on the SparkContext).  Without either, a
    local session uses its warehouse folder; on a cluster that may be one
    machine's own disk, so an error is raised instead.  The SparkContext
    checkpoint folder is set from it when still unset, so
    ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        current = sc.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + _WORK_SUBDIR
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the shared root for one job's stored tables.

    With ``fresh`` a unique run folder is appended, so concurrent or repeated
    runs never write into each other's outputs.
    """
    path = "/".join([shared_root(spark), *parts])
    if fresh:
        path += "/run-" + uuid.uuid4().hex[:12]
    return path


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared root and read it back, for a result that several steps use."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
