"""Session construction and shared-storage locations.

Jobs that cut lineage or persist intermediate results write under the folder named by
``spark.checkpoint.dir``; on a cluster that is shared storage, so a lost executor never
takes an intermediate result with it. The setting is read from the running session and
is only filled in here when nothing set it (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Spark deletes checkpoint files once nothing refers to their data.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the SparkContext's checkpoint folder or ``spark.checkpoint.dir``. When neither
    is set and Spark runs in local mode (one machine, as in tests), a fresh folder under
    the system temporary directory is registered; on a cluster an unset setting is an
    error rather than a silent machine-local fallback.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage for this cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Register ``spark.checkpoint.dir`` with the SparkContext when it is configured."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera-{name}-{uuid.uuid4().hex[:12]}"
