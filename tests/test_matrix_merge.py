"""Merging late rows into the stored matrix: stops, repeats and untouched users."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from folioscope.plans import feature_matrix as fm
from folioscope.plans import upsert as up
from folioscope.sources import labels as lab
from folioscope.sources import market as mkt
from folioscope.sources import snapshots as snap

CUTOFF = "2023-11-20 00:00:00"


def _files(path):
    return {p: os.stat(p).st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_a_merge_adds_changed_users_and_loses_nobody(spark, tmp_path):
    base, path = data_dir("sf0.001"), str(tmp_path / "matrix")
    raw, labels, market = snap.read_raw_snapshots(spark, base), lab.read_raw_labels(spark, base), mkt.read_raw_market(spark, base)
    # Half of the users sent nothing after the cutoff.
    raw = raw.filter((F.crc32("user_id") % 2 == 0) | (F.col("loaded_at") <= F.lit(CUTOFF).cast("timestamp_ntz"))).checkpoint()

    def matrix(rows):
        return fm.feature_matrix(snap.prepare_snapshots(rows), lab.prepare_labels(labels), mkt.prepare_market(market))

    up.store_matrix(matrix(up.loaded_by(raw, CUTOFF)), path)
    before, files = [tuple(r) for r in up.read_merged(spark, path).collect()], _files(path)
    # Rows of a merge that stopped before its users were listed.
    fm.write_matrix(up.read_merged(spark, path).limit(5), f"{path}/rows/{up.MERGE}=2")
    assert_same_rows(up.read_merged(spark, path), before)

    want = [tuple(r) for r in matrix(raw).collect()]
    for _ in range(2):  # the second run has nothing to change
        assert_same_rows(up.upsert_feature_matrix(spark, path, raw, labels, market, CUTOFF), want)
    after = _files(path)
    assert files.items() <= after.items()
    merged = spark.read.parquet(f"{path}/rows/{up.MERGE}=2")
    assert merged.filter(F.crc32("user_id") % 2 == 1).isEmpty() and not merged.isEmpty()

    up.store_matrix(matrix(up.loaded_by(raw, CUTOFF)), path)  # a full rebuild takes the place of all merges
    assert_same_rows(up.read_merged(spark, path), before)
