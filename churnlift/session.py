"""Spark session helpers and the shared folder for durable intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "churnlift", checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions from measured
    sizes; the web UI stays off.  ``checkpoint_dir`` is applied only when the
    cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Let Spark delete checkpoint files of frames that are no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, model folders and job state go there, never to a
    machine-local temporary folder.
    """
    directory = spark.conf.get(CHECKPOINT_CONF, None)
    if not directory:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext adds a per-application sub-folder; keep its parent
            # so that state written by one application is found by the next.
            directory = current.rstrip("/").rsplit("/", 1)[0]
    if not directory and required:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder every executor can "
            "reach so that long plans can be checkpointed"
        )
    return directory


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def work_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder for job state such as models or tables."""
    pieces = [shared_dir(spark).rstrip("/"), "churnlift", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)
