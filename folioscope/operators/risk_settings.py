"""How far rankings by Sharpe, Sortino and beta depend on the risk-free rate and the window lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.columns import month_start
from folioscope.operators.features import KEY, RETURN_COLUMNS, RiskSettings, last_non_null, trading_returns, with_risk_ratios
from folioscope.operators.ranking import correlation, mean_rank, median, value_ranks
from folioscope.operators.timeseries import benchmark_moments, benchmark_returns

RATIOS = ("sharpe_ratio", "sortino_ratio", "portfolio_beta")
BASE = "base"
COMPARED = {
    BASE: RiskSettings(),
    "zero_rate": RiskSettings(risk_free_annual=0.0),
    "short": RiskSettings(sharpe_window=45, beta_window=30),
    "long": RiskSettings(sharpe_window=180, beta_window=120),
}


def ratios_by_setting(daily: DataFrame, market: DataFrame, settings: dict[str, RiskSettings]) -> DataFrame:
    """Month-end ratios of every user under each setting, from one pass over the daily rows.

    One row per user, month, ratio and setting with a value, and the ``base`` value beside it.
    """
    returns = benchmark_returns(market)
    moments = [
        benchmark_moments(returns, s.beta_window, s.beta_min_periods).select(
            "date", "benchmark_return", F.col("bench_mean").alias(f"bench_mean_{name}"), F.col("bench_var").alias(f"bench_var_{name}"))
        for name, s in settings.items()]
    bench = reduce(lambda a, b: a.join(b.drop("benchmark_return"), "date"), moments)
    traded = trading_returns(daily.select("user_id", "date", "aum", month_start("date").alias("month")), bench)
    traded = with_risk_ratios(traded, {f"_{name}": s for name, s in settings.items()}, RETURN_COLUMNS)
    monthly = traded.groupBy(*KEY).agg(*[last_non_null(f"{r}_{name}").alias(f"{r}_{name}") for r in RATIOS for name in settings])
    return monthly.select(*KEY, F.inline(F.array(*[
        F.struct(F.lit(name).alias("setting"), F.lit(r).alias("ratio"), F.col(f"{r}_{name}").alias("value"),
                 F.col(f"{r}_{BASE}").alias("base_value")) for name in settings for r in RATIOS]))).filter(F.col("value").isNotNull())


def risk_settings_sensitivity(daily: DataFrame, market: DataFrame,
                              settings: dict[str, RiskSettings] | None = None) -> DataFrame:
    """Per setting, month and ratio: the users with a value, their median, and how users rank against ``base``.

    ``rank_correlation`` compares the users who have a value under both settings; equal values share
    their mean rank.
    """
    cell = ["setting", "month", "ratio"]
    values = ratios_by_setting(daily, market, settings or COMPARED).checkpoint()
    medians = value_ranks(values, *cell).groupBy(*cell).agg(F.max("values").alias("users"), median().alias("median"))
    both = values.filter(F.col("base_value").isNotNull())
    ranks = value_ranks(both, *cell).select(*cell, "value", mean_rank().alias("rank"))
    base_ranks = value_ranks(both.select(*cell, F.col("base_value").alias("value")), *cell).select(
        *cell, F.col("value").alias("base_value"), mean_rank().alias("base_rank"))
    compared = both.join(ranks, [*cell, "value"]).join(base_ranks, [*cell, "base_value"]).groupBy(*cell).agg(
        correlation("rank", "base_rank").alias("rank_correlation"))
    return medians.join(compared, cell, "left")
