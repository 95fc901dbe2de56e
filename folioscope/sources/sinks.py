"""Parquet tables that are updated by key.

Parquet has no row-level update, so an update writes the new contents of every partition that
holds an updated key to a folder of its own version.  A list of partitions and versions then gets
one more small file, which makes the new contents live at once.  Live files are never changed: a
stop before that leaves the old contents, and a replayed batch gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

DELETE_FLAG = "_delete"
VERSION = "table_version"
ADAPTIVE = "spark.sql.adaptive.enabled"


def read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The files under ``path``, or None where there is no such path."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _versions(spark: SparkSession, path: str, partition_by: list[str], schema: StructType) -> DataFrame | None:
    listed = StructType([*(schema[c] for c in partition_by), StructField(VERSION, LongType())])
    versions = read_or_none(spark, f"{path}/versions", listed)
    return versions and versions.groupBy(*partition_by).agg(F.max(VERSION).alias(VERSION))


def read_updated(spark: SparkSession, path: str, partition_by: list[str], schema: StructType) -> DataFrame | None:
    """The live rows of a table that :func:`upsert` maintains; None before its first update."""
    versions = _versions(spark, path, partition_by, schema)
    if versions is None:
        return None
    # Only folders of versions that some partition still uses are read.
    live = [row[0] for row in versions.select(VERSION).distinct().collect()]
    stored = spark.read.schema(StructType([*schema.fields, StructField(VERSION, LongType())])).parquet(f"{path}/data")
    return stored.filter(F.col(VERSION).isin(live)).join(versions, [*partition_by, VERSION]).select(*schema.names)


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Plan adaptively inside a ``foreachBatch`` sink.

    Streams switch adaptive execution off for the sake of their state.  Without it every task of an
    update would write a file of its own to every partition.  Only for written tables, not for the batch.
    """
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


def stage_batch(batch: DataFrame, staging: str) -> DataFrame:
    """Write a micro-batch once and read it back.

    A ``foreachBatch`` DataFrame is recomputed by every action on it; the
    upsert reads its rows several times, so it works from this written copy
    (overwritten when the batch is replayed).
    """
    path = staging.rstrip("/") + "_batch"
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], partition_by: list[str],
           schema: StructType) -> None:
    """Replace the rows of ``updates``' keys in the table at ``path``.

    ``updates`` holds the table's columns and a boolean ``_delete``; rows with
    ``_delete`` true remove their key.  ``partition_by`` columns must be
    functions of the key, so that a key never moves between partitions.
    ``updates`` is read several times, so it should be a written table
    (see :func:`stage_batch`).
    """
    with adaptive(spark):
        _upsert(spark, path, updates, keys, partition_by, schema)


def _upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], partition_by: list[str],
            schema: StructType) -> None:
    touched = updates.select(*partition_by).distinct()
    if touched.isEmpty():
        return
    rows = updates.filter(~F.col(DELETE_FLAG)).select(*schema.names)
    current, version = read_updated(spark, path, partition_by, schema), 1
    if current is not None:
        version += _versions(spark, path, partition_by, schema).agg(F.max(VERSION)).first()[0]
        kept = current.join(touched, partition_by, "left_semi").join(updates.select(*keys), keys, "left_anti")
        rows = kept.select(*schema.names).unionByName(rows)
    # Large partitions are split over several tasks.
    rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        f"{path}/data/{VERSION}={version}")
    touched.withColumn(VERSION, F.lit(version).cast("long")).coalesce(1).write.mode("append").parquet(f"{path}/versions")
