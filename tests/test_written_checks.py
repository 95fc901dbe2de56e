"""Faulty tables are caught before and after they are written; quantiles stand many equal values."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from folioscope.plans import feature_matrix as fm
from folioscope.plans.market_ingest import ingest_market_bars
from folioscope.sources.tables import ContractError, read_table


def test_a_stored_matrix_without_a_column_fails_its_check(spark):
    path = tempfile.mkdtemp(prefix="matrix-", dir="/tmp") + "/matrix"
    spark.createDataFrame([("u", 0.5)], "user_id string, hhi double").withColumn("month", F.lit("2023-01-01")).write.partitionBy(
        "month").parquet(path)
    checks = {r["check"]: r["passed"] for r in fm.check_feature_matrix(fm.read_stored(spark, path)).collect()}
    assert checks["non_empty"] and not checks["column_count"]


def test_broken_bars_do_not_replace_the_market_table(spark):
    main, retry, basket = (
        read_table(spark, data_dir("sf0.001"), t) for t in ("quote_batch_main", "quote_batch_retry", "ticker_basket"))
    path = tempfile.mkdtemp(prefix="bars-", dir="/tmp") + "/market_data"
    before = ingest_market_bars(main, retry, basket, path).count()
    high = next(c for c in main.columns if c.lower() == "high_spy")
    # Made-up fault: every high of one ticker lies below its low.
    with pytest.raises(ContractError, match="high"):
        ingest_market_bars(main.withColumn(high, F.lit(0.01)), retry, basket, path, strict=True)
    stored = spark.read.parquet(path)
    assert stored.count() == before and stored.filter("high < low").isEmpty()
