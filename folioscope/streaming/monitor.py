"""Running counts of daily-contract violations per load day while the feed streams.

Every arriving row counts, repeats included.  The streaming aggregation's
state holds one counter per (load day, rule, column) -- bounded by the load
calendar times sixteen rules -- and each micro-batch upserts the counters it
changed.  No watermark: rows are accepted however late they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from folioscope.sources.contracts import SNAPSHOTS
from folioscope.sources.sinks import DELETE_FLAG, read_updated, stage_batch, upsert
from folioscope.sources.tables import coerce
from folioscope.streaming.snapshots import read_feed_stream

MONITOR_SCHEMA = StructType([
    StructField("load_date", DateType()), StructField("rule", StringType()),
    StructField("column_name", StringType()), StructField("violations", LongType()),
])
KEY = ["load_date", "rule", "column_name"]


def violations_by_load_day(feed: DataFrame) -> DataFrame:
    """(load day, rule, column) counts of the rows breaking each snapshot rule."""
    rows = coerce(feed, SNAPSHOTS)
    broken = F.filter(
        F.array(*[
            F.when(r.breaks(), F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column_name")))
            for r in SNAPSHOTS.rules
        ]),
        lambda x: x.isNotNull(),
    )
    exploded = rows.select(F.to_date("loaded_at").alias("load_date"), F.explode(broken).alias("v"))
    return exploded.groupBy("load_date", F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("violations")
    )


class MonitorSink:
    def __init__(self, table: str, staging: str):
        self.table = table
        self.staging = staging

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        updates = stage_batch(
            changed.select(*[f.name for f in MONITOR_SCHEMA.fields], F.lit(False).alias(DELETE_FLAG)), self.staging
        )
        upsert(changed.sparkSession, self.table, updates, KEY, ["load_date"], MONITOR_SCHEMA)


def start_violation_monitor(spark: SparkSession, source: str, checkpoint: str, table: str, staging: str,
                            available_now: bool = True) -> StreamingQuery:
    feed = read_feed_stream(spark, source)
    writer = (
        violations_by_load_day(feed).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(MonitorSink(table, staging))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_monitor(spark: SparkSession, path: str) -> DataFrame:
    df = read_updated(spark, path, ["load_date"], MONITOR_SCHEMA)
    if df is None:
        return spark.createDataFrame([], MONITOR_SCHEMA)
    return df.select(*[f.name for f in MONITOR_SCHEMA.fields])
