"""Where jobs write: shared output folders taken from the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.tillbook.output.dir"


def shared_root(spark: SparkSession) -> str:
    """Base folder for tables that jobs write.

    ``spark.tillbook.output.dir`` wins when set; otherwise the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``) is used, then the SQL
    warehouse.  On a cluster a warehouse on a local disk is refused, since the
    executors would not see each other's files.
    """
    conf = spark.conf
    for key in (OUTPUT_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    warehouse = conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"executors may not share the folder {warehouse}: set {OUTPUT_CONF} or spark.checkpoint.dir to one that they do")
    return warehouse


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tillbook/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keeps a directory that is already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{shared_root(spark)}/tillbook/checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
