"""Loader of the saved daily price bars.

A bar is rejected when a key or price is missing (NaN counts as missing), a
price is not above 0, volume is negative or high is below low.  NaN volume is
read as NULL, which is allowed.  Exact repeats count once; when differing bars
remain for one ``(ticker, date)`` all of them are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.sources.contracts import MARKET
from folioscope.sources.tables import coerce, read_table

BAR_COLUMNS = MARKET.names
PRICE_COLUMNS = ("open", "high", "low", "close")
BENCHMARK_TICKER = "SPY"


def read_raw_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return coerce(read_table(spark, base_dir, MARKET.table), MARKET)


def bar_reason() -> Column:
    """The first rule a bar breaks, or NULL for a usable bar (NaN already NULL)."""
    missing = F.greatest(*[F.col(c).isNull() for c in ("date", "ticker", *PRICE_COLUMNS)])
    nonpositive = F.greatest(*[F.col(c) <= 0 for c in PRICE_COLUMNS])
    return (
        F.when(missing, F.lit("missing_value"))
        .when(nonpositive, F.lit("price_not_positive"))
        .when(F.col("volume") < 0, F.lit("volume_negative"))
        .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
    )


def _resolved(raw: DataFrame) -> DataFrame:
    """Distinct usable bars with the number of differing versions of their key."""
    usable = raw.filter(bar_reason().isNull()).select(*BAR_COLUMNS).distinct()
    return usable.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        *[F.max(c).alias(c) for c in ("open", "high", "low", "close", "volume")],
    )


def prepare_market(raw: DataFrame) -> DataFrame:
    """One usable bar per ``(ticker, date)``; conflicting keys are dropped.

    With a single version left, ``max`` of each column is that version's value,
    so the aggregation stays a hash aggregation.
    """
    return _resolved(raw).filter(F.col("versions") == 1).select(*BAR_COLUMNS)


def quarantine_market(raw: DataFrame) -> DataFrame:
    """Rejected bars with the rule they break; conflicting versions as ``conflict``."""
    broken = (
        raw.withColumn("reason", bar_reason())
        .filter(F.col("reason").isNotNull())
        .select(*BAR_COLUMNS, "reason")
    )
    conflicted_keys = _resolved(raw).filter(F.col("versions") > 1).select("ticker", "date")
    usable = raw.filter(bar_reason().isNull()).select(*BAR_COLUMNS).distinct()
    conflicts = usable.join(conflicted_keys, ["ticker", "date"], "left_semi").withColumn(
        "reason", F.lit("conflict")
    )
    return broken.unionByName(conflicts.select(*BAR_COLUMNS, "reason"))


def load_market_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_market(read_raw_market(spark, base_dir))


def benchmark_bars(market: DataFrame, ticker: str = BENCHMARK_TICKER) -> DataFrame:
    """Prepared bars of the benchmark ticker (the filter reaches the Parquet scan)."""
    return market.filter(F.col("ticker") == ticker)
