"""Session construction and the shared working folder used for writes."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for zone-less timestamps,
# adaptive execution to coalesce small shuffles and split skewed ones.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
}


def build_session(master: str = "local[*]", app: str = "marketweave",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for k, v in BASE_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            # Static settings cannot change on a running session; they are
            # set at build time instead.
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; only when the session leaves it
    unset (a local run) is a fresh folder made and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="marketweave-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder, unique to this run and label.

    It is made with Spark's own file system client, so it lies in the cluster's
    store whatever that is.
    """
    path = f"{shared_dir(spark).rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return urlparse(path).path if path.startswith("file:") else path


def materialize(spark: SparkSession, df, label: str):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts lineage so later stages (iterative fits, counts, repeated scans) do
    not recompute the upstream plan; unlike a reliable RDD checkpoint of an
    uncached plan, the input is computed only once.
    """
    path = f"{run_dir(spark, label)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)


def task_count(spark: SparkSession) -> int:
    """Partitions for CPU-heavy stages: the session's shuffle partition count.

    Adaptive execution merges partitions by bytes, which leaves small but
    CPU-heavy inputs (HTML, text chunking, per-job file writes) in one task.
    An explicit count keeps them spread over the cluster; the cluster sizes
    ``spark.sql.shuffle.partitions`` for its data.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
