"""Analytics over the prepared market bars: volatility, beta, class returns, correlation."""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import (
    DENOMINATOR_FLOOR,
    PERIODS_PER_YEAR,
    clip,
    enforce_min_count,
    floor_at,
    month_start,
)
from folioscope.functions.shipping import ship_by_value
from folioscope.operators.timeseries import (
    BETA_MIN_PERIODS,
    BETA_WINDOW,
    SHARPE_MIN_PERIODS,
    SHARPE_WINDOW,
    rolling_stat,
    trailing,
)

ship_by_value(__name__)


def ticker_rolling_volatility(returns: DataFrame, window: int = SHARPE_WINDOW,
                              min_periods: int = SHARPE_MIN_PERIODS) -> DataFrame:
    """Trailing sample sd of each ticker's daily returns over ``window`` bars."""
    frame = trailing("ticker", "date", window)
    vol = rolling_stat(F.stddev_samp, "daily_return", frame, min_periods)
    return returns.select("ticker", "date", vol.alias("vol_90")).withColumn(
        "annualized_vol", F.col("vol_90") * math.sqrt(PERIODS_PER_YEAR)
    )


def ticker_beta_to_benchmark(returns: DataFrame, bench: DataFrame) -> DataFrame:
    """Month-end rolling beta of every ticker against the benchmark.

    Trading rows are the ticker's rows on trading dates; ``bench`` carries
    ``benchmark_return, bench_mean, bench_var`` per trading date and is small
    (one row per trading date), so it is joined by broadcast.
    """
    rows = returns.join(bench, "date", "inner")
    frame = trailing("ticker", "date", BETA_WINDOW)
    r = F.col("daily_return")
    p = r * F.col("benchmark_return")
    mean_p = enforce_min_count(F.avg(p).over(frame), F.count(p).over(frame), minimum=BETA_MIN_PERIODS)
    mean_r = enforce_min_count(F.avg(r).over(frame), F.count(r).over(frame), minimum=BETA_MIN_PERIODS)
    beta = clip((mean_p - mean_r * F.col("bench_mean")) / floor_at(F.col("bench_var"), DENOMINATOR_FLOOR),
                -5.0, 5.0)
    daily = rows.select("ticker", "date", beta.alias("beta"))
    return daily.groupBy("ticker", month_start("date").alias("month")).agg(
        F.max_by("beta", F.when(F.col("beta").isNotNull(), F.col("date"))).alias("beta")
    )


def asset_class_monthly_returns(market: DataFrame, basket: DataFrame) -> DataFrame:
    """Equal-weighted monthly return of each asset class.

    A ticker's monthly return compares its last close of the month with its
    last close of the previous calendar month; it has none without a bar in
    either month.
    """
    month_end = market.groupBy("ticker", month_start("date").alias("month")).agg(
        F.max_by("close", "date").alias("close")
    )
    w = Window.partitionBy("ticker").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_close = F.lag("close").over(w)
    monthly = month_end.select(
        "ticker",
        "month",
        F.when(prev_month == F.add_months("month", -1), F.col("close") / prev_close - 1).alias("ret"),
    ).filter(F.col("ret").isNotNull())
    return (
        monthly.join(basket.select("ticker", "asset_class"), "ticker")
        .groupBy("asset_class", "month")
        .agg(F.count(F.lit(1)).alias("tickers"), F.avg("ret").alias("mean_return"))
    )


_PAIR_SCHEMA = ("ticker_a string, ticker_b string, n long, sx double, sy double, sxx double, "
                "syy double, sxy double, min_x double, max_x double, min_y double, max_y double")


def _partial_pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per partition, pairwise sums over dates where both tickers have a return.

    Each input row is one date with the tickers' returns in it; the partition's
    dates are stacked into a dates x tickers matrix and the pairwise sums are
    matrix products.  The output has one row per ticker pair seen together in
    the partition, whatever the number of dates.
    """
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    df = pd.concat(frames, ignore_index=True)
    names = sorted({t for ts in df["tickers"] for t in ts})
    index = {t: i for i, t in enumerate(names)}
    d, k = len(df), len(names)
    x = np.zeros((d, k))
    m = np.zeros((d, k))
    for row, (ts, vs) in enumerate(zip(df["tickers"], df["returns"])):
        cols = [index[t] for t in ts]
        x[row, cols] = vs
        m[row, cols] = 1.0
    n = m.T @ m
    sx = (x.T @ m)
    sxx = ((x * x).T @ m)
    sxy = x.T @ x
    names = np.array(names)
    for i in range(k - 1):
        # All partners of one ticker at once.
        both = (m[:, i:i + 1] > 0) & (m[:, i + 1:] > 0)
        seen = np.flatnonzero(both.any(axis=0))
        if not len(seen):
            continue
        both, j = both[:, seen], seen + i + 1
        xi, xj = x[:, i:i + 1], x[:, j]
        yield pd.DataFrame({
            "ticker_a": names[i], "ticker_b": names[j], "n": n[i, j].astype(np.int64),
            "sx": sx[i, j], "sy": sx[j, i], "sxx": sxx[i, j], "syy": sxx[j, i], "sxy": sxy[i, j],
            "min_x": np.where(both, xi, np.inf).min(axis=0), "max_x": np.where(both, xi, -np.inf).max(axis=0),
            "min_y": np.where(both, xj, np.inf).min(axis=0), "max_y": np.where(both, xj, -np.inf).max(axis=0),
        })


def ticker_return_correlation(returns: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for every pair of tickers.

    Over the dates where both tickers have a return.  Dates are grouped into
    rows (one row holds a date's returns, at most one per ticker), each
    partition reduces its dates to pairwise sums with matrix products, and the
    partial sums are added up per pair.  No per-date pairs are ever emitted.
    Zero variance is detected exactly from the minimum and maximum.
    """
    by_date = (
        returns.filter(F.col("daily_return").isNotNull())
        .groupBy("date")
        .agg(F.sort_array(F.collect_list(F.struct("ticker", "daily_return"))).alias("entries"))
        .select(F.col("entries.ticker").alias("tickers"), F.col("entries.daily_return").alias("returns"))
    )
    partial = by_date.mapInPandas(_partial_pair_sums, _PAIR_SCHEMA)
    sums = partial.groupBy("ticker_a", "ticker_b").agg(
        F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"),
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    flat = (F.col("min_x") == F.col("max_x")) | (F.col("min_y") == F.col("max_y"))
    corr = F.when((F.col("n") >= 2) & ~flat & (vx > 0) & (vy > 0), clip(cov / F.sqrt(vx * vy), -1.0, 1.0))
    return sums.select("ticker_a", "ticker_b", F.col("n").alias("common_days"), corr.alias("correlation"))
