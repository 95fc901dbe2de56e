"""Tables that are updated by key, from inside a stream's sink."""

import glob
import os

from folioscope.sources import sinks


def test_an_update_writes_one_file_for_each_small_partition(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(800).selectExpr("id", "CAST(id % 4 AS INT) AS part", f"false AS {sinks.DELETE_FLAG}")
    before = spark.conf.get(sinks.ADAPTIVE)
    spark.conf.set(sinks.ADAPTIVE, "false")  # as streams do
    try:
        updates = sinks.stage_batch(rows.repartition(8), str(tmp_path / "staging"))
        sinks.upsert(spark, path, updates, ["id"], ["part"], rows.drop(sinks.DELETE_FLAG).schema)
        assert spark.conf.get(sinks.ADAPTIVE) == "false"
    finally:
        spark.conf.set(sinks.ADAPTIVE, before)
    folders = glob.glob(f"{path}/data/*/part=*")
    assert len(folders) == 4
    assert all(len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1 for folder in folders)
    assert sinks.read_updated(spark, path, ["part"], rows.drop(sinks.DELETE_FLAG).schema).count() == 800
