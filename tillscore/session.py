"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tillscore", extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join splitting and UTC time.

    Adaptive query execution re-plans joins and shuffle sizes from runtime
    statistics: it turns a join into a broadcast only when the measured side is
    below ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed shuffle
    partitions (the shared online-orders login holds a tenth of all lines).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    parts = shuffle_partitions or os.environ.get("TILLSCORE_SHUFFLE_PARTITIONS")
    if parts:  # else the cluster's own setting holds
        builder = builder.config("spark.sql.shuffle.partitions", str(parts))
    memory = os.environ.get("TILLSCORE_DRIVER_MEMORY", "16g")
    builder = (
        builder.config("spark.driver.memory", memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256KB")
        .config("spark.sql.files.openCostInBytes", os.environ.get("TILLSCORE_OPEN_COST", str(1 << 20)))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that cut lineage or keep state (checkpoints, streaming state, written
    tables) must use storage every executor can reach, so the location comes from
    ``spark.checkpoint.dir``.  A session without that setting gets an explicit
    error rather than a machine-local default.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return base.rstrip("/") + "/" + name
