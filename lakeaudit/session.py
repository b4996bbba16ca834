"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "lakeaudit",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render timestamps as text in UTC, as every profile and catalog expects."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that persist tables or reports without an explicit destination write
    below this folder, which every executor can reach.  It is read from the
    session and never invented here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/lakeaudit/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives executor loss, unlike a local checkpoint.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
