"""Landed quote batches, worked by hand from reshaping to coverage, and the sample of whole users."""

import datetime as dt

import pytest

from conftest import data_dir
from folioscope import jobs
from folioscope.plans.market_ingest import ingest_market_bars
from folioscope.sources import quotes

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def landed(spark):
    """Invented batches: BRK-B has a NaN and a null close, GONE never has a price, LATE comes with the retry."""
    nan = float("nan")
    fields = ("open", "high", "low", "close", "volume")
    main = spark.createDataFrame(
        [(T(2023, 1, 3), 1.0, 2.0, 0.5, 1.5, 10.0, 5.0, 6.0, 4.0, nan, 7.0, None, None, None, None, None),
         (T(2023, 1, 4), 1.1, 2.1, 0.6, 1.6, None, 5.1, 6.1, 4.1, 5.5, 8.0, None, None, None, None, None),
         (T(2023, 1, 5), 1.2, 2.2, 0.7, 1.7, 12.0, 5.2, 6.2, 4.2, None, 9.0, None, None, None, None, None)],
        "price timestamp_ntz, " + ", ".join(f"{f}_{t} double" for t in ("spy", "brk_b", "gone") for f in fields))
    retry = spark.createDataFrame(
        [(1, T(2023, 1, 4), 3.0, 4.0, 2.0, 3.5, 20.0, 9.0, 9.0, 9.0, 9.0, 9.0)],
        "attempt long, Price timestamp_ntz, " + ", ".join(f"{f}_{t} double" for t in ("LATE", "SPY") for f in map(str.capitalize, fields)))
    basket = spark.createDataFrame([("SPY", "large_cap"), ("BRK-B", "large_cap"), ("GONE", "sector"), ("LATE", "sector"), ("NEVER", "sector")],
                                   "ticker string, asset_class string")
    return main, retry, basket


BARS = {(D(2023, 1, 3), "SPY", 1.0, 2.0, 0.5, 1.5, 10.0), (D(2023, 1, 4), "SPY", 1.1, 2.1, 0.6, 1.6, None),
        (D(2023, 1, 5), "SPY", 1.2, 2.2, 0.7, 1.7, 12.0), (D(2023, 1, 4), "BRK-B", 5.1, 6.1, 4.1, 5.5, 8.0),
        (D(2023, 1, 4), "LATE", 3.0, 4.0, 2.0, 3.5, 20.0)}


def test_batches_become_long_bars(landed):
    main, retry, basket = landed
    bars, status = quotes.ingest_bars(main, retry, basket)
    assert bars.columns == ["date", "ticker", "open", "high", "low", "close", "volume"]
    found = [tuple(r) for r in bars.collect()]
    assert set(found) == BARS and len(found) == len(BARS)
    missing = {tuple(r) for r in quotes.missing_tickers(bars, status, basket).collect()}
    assert missing == {("LATE", "sector", "not_in_main"), ("NEVER", "sector", "not_in_main"), ("NEVER", "sector", "not_fetched"),
                       ("NEVER", "sector", "no_usable_rows"), ("GONE", "sector", "no_usable_rows")}


def test_the_ingest_writes_bars_and_their_coverage(spark, landed, tmp_path):
    path = str(tmp_path / "market")
    assert {tuple(r) for r in ingest_market_bars(*landed, path).collect()} == BARS
    coverage = {tuple(r) for r in spark.read.parquet(path + "_coverage").collect()}
    assert coverage == {("SPY", 3, D(2023, 1, 3), D(2023, 1, 5), 1.0), ("BRK-B", 1, D(2023, 1, 4), D(2023, 1, 4), 1 / 3),
                        ("LATE", 1, D(2023, 1, 4), D(2023, 1, 4), 1 / 3)}


def test_sampled_users_are_whole(spark):
    base = data_dir("odd")
    rows = jobs.prepared_daily(spark, base).toPandas()
    first = sorted(rows.user_id.unique())[:7]
    found = jobs.sample_users(spark, base, 7).toPandas()
    assert found.user_id.value_counts().to_dict() == rows[rows.user_id.isin(first)].user_id.value_counts().to_dict()
