"""Updated tables, folder-stored streams, exact rolling means and missing model inputs."""

import math
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from conftest import assert_same_rows, data_dir
from folioscope import jobs
from folioscope.operators.features import trading_history
from folioscope.sources import sinks
from folioscope.sources.contracts import SNAPSHOTS

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType()), StructField("part", LongType())])


def update(spark, path, rows):
    updates = spark.createDataFrame(rows, "k string, v long, part long, _delete boolean")
    sinks.upsert(spark, path, updates, ["k"], ["part"], SCHEMA)


def stored(spark, path):
    return sorted(tuple(r) for r in sinks.read_updated(spark, path, ["part"], SCHEMA).collect())


def test_deleted_rows_stay_deleted_and_replays_change_nothing(spark):
    path = tempfile.mkdtemp(prefix="updates-", dir="/tmp") + "/table"
    assert sinks.read_updated(spark, path, ["part"], SCHEMA) is None
    update(spark, path, [("a", 1, 0, False), ("b", 2, 1, False), ("c", 3, 1, False)])
    update(spark, path, [("a", None, 0, True)])
    assert stored(spark, path) == [("b", 2, 1), ("c", 3, 1)]
    for _ in range(2):
        update(spark, path, [("b", 5, 1, False)])
        assert stored(spark, path) == [("b", 5, 1), ("c", 3, 1)]


def test_a_stop_before_the_switch_loses_nothing(spark):
    path = tempfile.mkdtemp(prefix="updates-", dir="/tmp") + "/table"
    update(spark, path, [("a", 1, 0, False), ("b", 2, 0, False)])
    # Contents of a version that never became live, as a stopped run leaves them.
    spark.createDataFrame([("z", 9, 0)], SCHEMA).write.partitionBy("part").parquet(f"{path}/data/{sinks.VERSION}=2")
    assert stored(spark, path) == [("a", 1, 0), ("b", 2, 0)]
    update(spark, path, [("a", 7, 0, False)])
    assert stored(spark, path) == [("a", 7, 0), ("b", 2, 0)]


def test_streams_read_tables_stored_as_folders_and_files_that_land_later(spark):
    base, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in ("portfolio_snapshots", "market_data"):
        rows = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
        first, second = rows.randomSplit([0.6, 0.4], seed=1)
        first.repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))
        if name == "market_data":
            second.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
        else:
            jobs.snapshot_stream_ingest(spark, folder)
            second.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    got = jobs.snapshot_stream_ingest(spark, folder)
    assert_same_rows(got, [tuple(r) for r in jobs.load_portfolio_snapshots(spark, base).select(*got.columns).collect()])
    bars = jobs.streaming_market_bars(spark, folder)
    assert_same_rows(bars, [tuple(r) for r in jobs.load_market_data(spark, base).select(*bars.columns).collect()])


def test_sharpe_keeps_its_digits_after_a_large_jump(spark):
    aum = [0.01, 1e7]
    for i in range(200):
        aum.append(aum[-1] * (1 + 0.01 * math.sin(i)))
    days = spark.range(len(aum)).select(F.expr("date_add(date'2022-01-01', cast(id as int))").alias("date"), "id")
    values = spark.createDataFrame([*enumerate(aum)], "id long, aum double")
    history = days.join(values, "id").select(F.lit("u").alias("user_id"), "date", "aum")
    bench = days.select("date", F.lit(0.0).alias("benchmark_return"), F.lit(0.0).alias("bench_mean"), F.lit(1.0).alias("bench_var"))
    last = trading_history(history, bench).orderBy(F.desc("date")).first()
    returns = [b / a - 1 for a, b in zip(aum, aum[1:])][-90:]
    rate = last["trading_return"] - last["excess_return"]
    want = math.sqrt(252) * (statistics.fmean(returns) - rate) / statistics.stdev(returns)
    assert len(returns) == 90 and last["sharpe_ratio"] == pytest.approx(want, rel=1e-9)
