"""Per-key time-series building blocks: returns, trailing statistics, benchmark.

All frames count rows, never calendar days, and every window is partitioned
by its entity key, so that no window ever runs in a single task over a table
that grows with the data.  The benchmark is one ticker's bars: at most one
row per trading day, which bounds it by the calendar and not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import enforce_min_count, simple_return
from folioscope.sources.market import BENCHMARK_TICKER

BETA_WINDOW = 60
BETA_MIN_PERIODS = 20
SHARPE_WINDOW = 90
SHARPE_MIN_PERIODS = 30


def trailing(key: str, order: str, window: int):
    """Frame holding the current row and the ``window - 1`` rows before it."""
    return Window.partitionBy(key).orderBy(order).rowsBetween(1 - window, 0)


def rolling_stat(stat, c: Column | str, frame, min_periods: int) -> Column:
    """Trailing statistic, NULL until ``min_periods`` non-missing values are in the frame."""
    c = F.col(c) if isinstance(c, str) else c
    return enforce_min_count(stat(c).over(frame), F.count(c).over(frame), minimum=min_periods)


def ticker_daily_returns(market: DataFrame) -> DataFrame:
    """Close-to-close return of every ticker and the days since its previous bar.

    The previous bar is the ticker's latest earlier date however far back, so
    halts and holidays are bridged.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    prev_close = F.lag("close").over(w)
    return market.select(
        "ticker",
        "date",
        "close",
        simple_return(F.col("close"), prev_close).alias("daily_return"),
        F.datediff(F.col("date"), F.lag("date").over(w)).alias("gap_days"),
    )


def benchmark_returns(market: DataFrame, ticker: str = BENCHMARK_TICKER) -> DataFrame:
    """Daily returns of the benchmark close; these dates are the trading dates.

    The benchmark's first date has no return and is dropped.
    """
    bars = market.filter(F.col("ticker") == ticker).select("ticker", "date", "close")
    w = Window.partitionBy("ticker").orderBy("date")
    return (
        bars.select(
            "date",
            "close",
            (F.col("close") / F.lag("close").over(w) - 1).alias("benchmark_return"),
        )
        .filter(F.col("benchmark_return").isNotNull())
    )


def benchmark_moments(returns: DataFrame, window: int = BETA_WINDOW,
                      min_periods: int = BETA_MIN_PERIODS) -> DataFrame:
    """Trailing mean and sample variance of the benchmark return, per trading date."""
    frame = (
        Window.partitionBy(F.lit(1).alias("benchmark"))
        .orderBy("date")
        .rowsBetween(1 - window, 0)
    )
    return returns.select(
        "date",
        "benchmark_return",
        rolling_stat(F.avg, "benchmark_return", frame, min_periods).alias("bench_mean"),
        rolling_stat(F.var_samp, "benchmark_return", frame, min_periods).alias("bench_var"),
    )
