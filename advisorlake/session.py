"""Session helpers: building a session and finding shared storage for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: AQE for runtime re-planning and skew splits,
# UTC so that file times and parsed timestamps never depend on the host zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (one row per advisor-month) lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "advisorlake",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Private folders of local sessions that were started without a shared folder.
_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    Warehouse copies, staging data, stream checkpoints and exports made by the
    registered jobs live below it, so they survive the loss of an executor.
    Only a local-mode session without the setting gets a private folder of its
    own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="advisorlake-")
    _LOCAL_ROOTS[app] = root
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the storage root for one run of one job."""
    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the storage root and read it back, for steps that use it several times."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parallelism(spark: SparkSession) -> int:
    """Number of tasks for partitioned writes: the session's shuffle parallelism.

    Naming the count keeps adaptive execution from merging a small shuffle
    into one task, which would then write every partition folder alone.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
