"""Session settings and the shared scratch location.

Intermediate tables are written under the folder that the cluster names in
``spark.checkpoint.dir``: it is shared by every executor, so a written table
survives the loss of any executor and cuts lineage for later stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starmart", ui: bool = False,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``.

    ``conf`` keys use double underscores for dots (``spark__sql__shuffle__partitions``).
    The web UI stays off unless ``ui=True``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "true" if ui else "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the session names none: a machine-local folder would not
    survive the loss of the executor that wrote it.
    """
    # The configured folder itself, not the per-application folder Spark creates inside
    # it, so job outputs and stream checkpoints are found again by later applications.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one written table."""
    return f"{checkpoint_root(spark)}/starmart/{name}-{uuid.uuid4().hex}"
