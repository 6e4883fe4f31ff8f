"""Session settings and the shared work folder used for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams remember every event id; that state belongs on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cinegrid", **conf: str) -> SparkSession:
    """Create (or get) a session with the package's recommended settings.

    Extra keyword settings use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate state.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    folder given to ``SparkContext.setCheckpointDir``), which every executor
    can reach. Only in local mode, where one machine runs everything, a
    temporary folder serves if none is set.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a local
        # folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="cinegrid-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared work root."""
    return f"{work_root(spark)}/cinegrid-runs/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
