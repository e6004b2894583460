"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins and coalesces shuffle
# partitions at run time and splits skewed join partitions; the session time
# zone only matters for display because all timestamps are timestamp_ntz.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app: str = "fundflow") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings.

    On a cluster the caller builds its own session; this is for tests,
    notebooks and single-machine runs.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that write intermediate tables, streaming checkpoints or exports
    without an explicit path put them here, because on a cluster it is the
    one folder every executor can reach.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path and required and spark.sparkContext.master.split("[")[0] == "local":
        # One machine runs everything: a fresh folder of its own will do.
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
    if not path and required:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() before running jobs that write output")
    return path


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fundflow/{name}-{uuid.uuid4().hex[:12]}"
