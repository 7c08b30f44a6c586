"""Session settings and shared storage locations."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the pipeline relies on: UTC times, ANSI arithmetic (overflow
# raises), adaptive execution with skew-join splitting and partition
# coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

WAREHOUSE_CONF = "solelake.warehouse.dir"


def build_session(app_name: str = "solelake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` (and ``extra``) applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Shared root for layer tables: ``solelake.warehouse.dir``, else Spark's warehouse dir."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse root for one run of ``job``."""
    return f"{warehouse_root(spark)}/solelake/{job}-{time.time_ns() // 1000}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the warehouse root is set only if none is."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or f"{warehouse_root(spark)}/solelake/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()
