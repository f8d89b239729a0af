"""SparkSession settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (partition
# coalescing and skew-join splitting) and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "geotally",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with :data:`RECOMMENDED_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables and stream checkpoints.

    It lives under ``spark.checkpoint.dir``, the shared folder a cluster names
    for this.  Only a local-mode session without that setting falls back to a
    new local temporary folder; a cluster session without it is an error,
    because executors cannot share a machine-local folder.
    """
    import os
    import tempfile
    import uuid

    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for "
                             f"the {purpose} scratch data")
        base = tempfile.mkdtemp(prefix="geotally-")
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex}") if "://" not in base \
        else f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at ``spark.checkpoint.dir`` (or a
    scratch folder in local mode) if none is set yet."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or scratch_dir(spark, "checkpoints"))
