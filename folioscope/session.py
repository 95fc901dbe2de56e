"""Spark session settings and the shared work area of written tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app: str = "folioscope", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, job outputs and streaming checkpoints live
    under it, so that any executor can read them and a restarted job finds
    them again.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for a job's written tables, separate for each input folder."""
    place = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "folioscope", tag, *parts])
