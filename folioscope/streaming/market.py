"""Streaming ingest of daily price bars into the validated market table.

Broken bars are rejected row by row and written to a quarantine table by an
exactly-once file sink.  Usable bars feed a stateful aggregation keyed by
``(ticker, date)`` that remembers whether differing versions have arrived:
exact repeats leave it unchanged, and a second differing version removes the
key from the market table for good, as the batch loader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from folioscope.functions.columns import month_start
from folioscope.sources.contracts import MARKET
from folioscope.sources.market import BAR_COLUMNS, bar_reason
from folioscope.sources.sinks import DELETE_FLAG, read_updated, stage_batch, upsert
from folioscope.sources.snapshots import row_fingerprint
from folioscope.sources.tables import coerce

BAR_SCHEMA = StructType([StructField(n, t) for n, t in MARKET.columns])
TABLE_SCHEMA = StructType(list(BAR_SCHEMA.fields) + [StructField("month", DateType())])
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")


def bar_versions(bars: DataFrame) -> DataFrame:
    """Per (ticker, date): one usable version's values and whether versions differ."""
    usable = coerce(bars, MARKET).filter(bar_reason().isNull())
    fp = row_fingerprint(VALUE_COLUMNS)
    agg = usable.groupBy("ticker", "date").agg(
        F.max(F.struct(fp.alias("fp"), *[F.col(c) for c in VALUE_COLUMNS])).alias("top"),
        F.min(fp).alias("low_fp"),
    )
    return agg.select(
        "date", "ticker", *[F.col("top")[c].alias(c) for c in VALUE_COLUMNS],
        (F.col("top.fp") != F.col("low_fp")).alias("conflict"),
    )


def broken_bars(bars: DataFrame) -> DataFrame:
    checked = coerce(bars, MARKET)
    return checked.withColumn("reason", bar_reason()).filter(F.col("reason").isNotNull())


class MarketUpsertSink:
    def __init__(self, table: str, staging: str):
        self.table = table
        self.staging = staging

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        updates = stage_batch(changed.select(*BAR_COLUMNS, month_start("date").alias("month"),
                                             F.col("conflict").alias(DELETE_FLAG)), self.staging)
        upsert(changed.sparkSession, self.table, updates, ["ticker", "date"], ["month"], TABLE_SCHEMA)


def start_market_stream(spark: SparkSession, source: str, checkpoint: str, table: str, quarantine: str,
                        staging: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    reader = spark.readStream.schema(BAR_SCHEMA)
    feed = reader.parquet(source)
    rejected = (
        broken_bars(feed).writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    current = (
        bar_versions(feed).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/table")
        .foreachBatch(MarketUpsertSink(table, staging))
    )
    if available_now:
        rejected = rejected.trigger(availableNow=True)
        current = current.trigger(availableNow=True)
    queries = [rejected.start(), current.start()]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_market_table(spark: SparkSession, path: str) -> DataFrame:
    df = read_updated(spark, path, ["month"], TABLE_SCHEMA)
    if df is None:
        return spark.createDataFrame([], BAR_SCHEMA)
    return df.select(*BAR_COLUMNS)
