"""Session defaults and the shared storage root of a run."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings this job relies on; a cluster's own values win where already set.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "pulseboard", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Layer tables, models, ingestion logs and streaming checkpoints all live
    below it, so every executor sees them and they survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a session without a local SparkContext (Spark Connect)
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make Dataset.checkpoint() write below the shared storage root."""
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the server's checkpoint setting applies
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(spark) + "/rdd-checkpoints")


def application_id(spark: SparkSession) -> str:
    """Id of the running application (keys per-application caches)."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "session")


# Version of the stored layout (layer tables, logs, state snapshots). Bumping
# it starts every namespace afresh instead of resuming state an older layout
# wrote.
STATE_VERSION = 6


def dataset_key(data_dir: str) -> str:
    """Short stable name for an input folder, used to keep outputs apart."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"u{digest}_v{STATE_VERSION}"
