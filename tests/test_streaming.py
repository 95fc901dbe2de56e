"""Streams end in the same state as the batch jobs, across several batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from folioscope import jobs


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_stream_equals_loader(spark, folder):
    base = data_dir(folder)
    expected = jobs.load_portfolio_snapshots(spark, base)
    got = jobs.snapshot_stream_ingest(spark, base)
    assert_same_rows(got, rows_of(expected.select(*got.columns)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_portfolio_feature_stream_equals_batch(spark, folder):
    base = data_dir(folder)
    expected = jobs.portfolio_features(spark, base)
    got = jobs.streaming_portfolio_features(spark, base)
    assert_same_rows(got, rows_of(expected.select(*got.columns)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_market_stream_equals_loader(spark, folder):
    base = data_dir(folder)
    expected = jobs.load_market_data(spark, base)
    got = jobs.streaming_market_bars(spark, base)
    assert_same_rows(got, rows_of(expected.select(*got.columns)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_violation_monitor_sums_to_report(spark, folder):
    base = data_dir(folder)
    monitor = jobs.streaming_violation_monitor(spark, base)
    assert monitor.filter(F.col("violations") <= 0).count() == 0
    summed = monitor.groupBy("rule", "column_name").agg(F.sum("violations").alias("violations"))
    report = jobs.rule_violation_report(spark, base).filter(
        (F.col("table_name") == "portfolio_snapshots") & (F.col("violations") > 0)
    ).select("rule", "column_name", "violations")
    assert_same_rows(summed, rows_of(report))
