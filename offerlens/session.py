"""Session helpers: recommended settings, the shared checkpoint folder and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and
# shuffles at run time, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that drop repeated rows keep every id: state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "offerlens", **conf) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local session without one gets a fresh private
    folder; on a cluster the setting is required, since executors must share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="offerlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder at once and read from there from now on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables.

    Under ``spark.offerlens.output.dir`` when set, else under the shared
    checkpoint folder. Each call returns a new path, so earlier runs are never
    touched.
    """
    root = spark.conf.get("spark.offerlens.output.dir", None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/offerlens-output"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
