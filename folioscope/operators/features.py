"""Monthly per-user features: portfolio, behaviour and risk.

The three groups are written as column expressions over one daily frame so
that the labelled feature matrix is a single plan:

    prepared rows -> broadcast benchmark -> shuffle by user_id -> windows
    (trading returns, then calendar history) -> one monthly aggregate ->
    trailing statistics at the end of each month

Partitioning by ``user_id`` satisfies the windows, the aggregate and the
trailing statistics, so daily rows are shuffled once after the loader's
de-duplication, and the feature groups never have to be joined with each
other.

Rules worth knowing (they differ from the textbook statistics on purpose):

* Missing values stay missing through every bound and floor.
* ``drs`` is a population covariance over sample standard deviations, each
  moment over its own non-missing values.
* ``deposit_regularity`` is one whole-history value repeated on every month,
  and ``drs`` reads one day into the next month: both look ahead, which a
  training set built from them must account for.
* Sortino divides by the sample standard deviation of ``min(r, 0)``; beta
  divides a population covariance by the benchmark's sample variance, whose
  moments come from the benchmark's own calendar.
* ``max_drawdown`` is the month's range of AUM over its maximum, ignoring order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import (
    DENOMINATOR_FLOOR,
    DEPOSIT_THRESHOLD,
    PERIODS_PER_YEAR,
    RISK_FREE_ANNUAL,
    clip,
    daily_hhi,
    enforce_min_count,
    floor_at,
    is_weekend,
    month_start,
    rise_from_zero,
    simple_return,
)
from folioscope.functions.trailing import LastFrame, with_last_frames, with_trailing_stats
from folioscope.operators.timeseries import (
    BETA_MIN_PERIODS,
    BETA_WINDOW,
    SHARPE_MIN_PERIODS,
    SHARPE_WINDOW,
)

PORTFOLIO_COLUMNS = ["hhi", "enp", "turnover_rate", "cash_drag", "aum_growth_mom", "avg_aum"]
BEHAVIOR_COLUMNS = ["trade_frequency", "drs", "deposit_regularity", "weekend_trade_ratio"]
RISK_COLUMNS = ["sharpe_ratio", "sortino_ratio", "max_drawdown", "portfolio_beta"]
FEATURE_COLUMNS = PORTFOLIO_COLUMNS + BEHAVIOR_COLUMNS + RISK_COLUMNS
KEY = ["user_id", "month"]
# What the rolling ratios are made of.
RETURN_COLUMNS = ("trading_index", "trading_return", "downside", "product")


@dataclass(frozen=True)
class RiskSettings:
    """The yearly risk-free rate, and window lengths and least counts in trading rows."""

    risk_free_annual: float = RISK_FREE_ANNUAL
    sharpe_window: int = SHARPE_WINDOW
    sharpe_min_periods: int = SHARPE_MIN_PERIODS
    beta_window: int = BETA_WINDOW
    beta_min_periods: int = BETA_MIN_PERIODS


DEFAULT_RISK = RiskSettings()

_DAILY_INPUTS = ["user_id", "date", "aum", "num_positions", "top_holding_pct", "cash_pct",
                 "num_trades_today"]


def _by_user(by: tuple[str, ...]):
    return Window.partitionBy(*by).orderBy("date")


# ---------------------------------------------------------------- calendar history

def calendar_history(daily: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Day-by-day history of each user, in date order with gaps ignored.

    Adds ``month``, ``daily_return`` (NULL on the first row and after a zero
    AUM), ``jump`` (a rise from exactly 0), ``deposit``, ``next_day_trades``
    (across month ends), ``weekend_trades``, ``row_number`` and ``gap_rows``
    (rows since the previous deposit, on deposit rows).  Each value of the
    columns ``by`` has a history of its own.
    """
    wu = _by_user(by)
    before = wu.rowsBetween(Window.unboundedPreceding, -1)
    step0 = daily.select(
        *[c for c in daily.columns],
        month_start("date").alias("month"),
        F.lag("aum").over(wu).alias("_prev_aum"),
        F.lead("num_trades_today").over(wu).alias("next_day_trades"),
        F.row_number().over(wu).cast("long").alias("row_number"),
    )
    prev_aum = F.col("_prev_aum")
    step1 = step0.withColumns({
        "daily_return": simple_return(F.col("aum"), prev_aum),
        "jump": rise_from_zero(F.col("aum"), prev_aum),
    }).drop("_prev_aum")
    deposit = F.coalesce(F.col("daily_return") > DEPOSIT_THRESHOLD, F.lit(False)) | F.col("jump")
    step2 = step1.withColumns({
        "deposit": deposit,
        "weekend_trades": F.when(is_weekend("date"), F.col("num_trades_today")).otherwise(F.lit(0).cast("long")),
    })
    prev_deposit_row = F.last(F.when(F.col("deposit"), F.col("row_number")), ignorenulls=True).over(before)
    return step2.withColumn(
        "gap_rows", F.when(F.col("deposit"), F.col("row_number") - prev_deposit_row)
    )


def gap_aggs() -> list[Column]:
    gap = F.col("gap_rows")
    return [F.count(gap).alias("_gaps"), F.sum(gap).alias("_gap_sum"), F.sum(gap * gap).alias("_gap_squares")]


def with_deposit_regularity(monthly: DataFrame) -> DataFrame:
    """Population sd of the user's deposit gaps, NULL below 3 deposits (2 gaps).

    Worked out from each month's :func:`gap_aggs`.  These are whole numbers, so nothing is rounded
    before the root.
    """
    wall = Window.partitionBy("user_id")
    n, total, squares = (F.sum(c).over(wall) for c in ("_gaps", "_gap_sum", "_gap_squares"))
    return monthly.withColumn("_deposit_regularity", F.when(n >= 2, F.sqrt((n * squares - total * total).cast("double")) / n))


# ---------------------------------------------------------------- trading rows

def trading_returns(history: DataFrame, bench: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Adds the benchmark and the trading-row returns.

    ``bench`` holds one row per trading date, so the calendar bounds its size
    (a century has 26,000) and it is broadcast: daily rows aren't shuffled by date.
    A row is a trading row when its date is a trading date.  The trading
    return compares AUM with the user's previous trading row: NULL on the
    first one and from 0 to 0; a rise from 0 is skipped but counts as a
    downside of 0.  ``trading_index`` numbers the trading rows.
    """
    wu = _by_user(by)
    before = wu.rowsBetween(Window.unboundedPreceding, -1)
    upto = wu.rowsBetween(Window.unboundedPreceding, 0)
    trading = F.col("benchmark_return").isNotNull()
    joined = history.join(F.broadcast(bench), "date", "left").withColumn("is_trading", trading)
    step0 = joined.select(
        "*",
        F.last(F.when(F.col("is_trading"), F.col("aum")), ignorenulls=True).over(before).alias("_prev_trading_aum"),
        F.sum(F.col("is_trading").cast("long")).over(upto).alias("trading_index"),
    )
    prev_trading_aum = F.col("_prev_trading_aum")
    step1 = step0.withColumns({
        "trading_return": F.when(F.col("is_trading"), simple_return(F.col("aum"), prev_trading_aum)),
        "from_zero": F.col("is_trading") & rise_from_zero(F.col("aum"), prev_trading_aum),
    }).drop("_prev_trading_aum")
    tr = F.col("trading_return")
    return step1.withColumns({
        "downside": F.when(F.col("from_zero"), F.lit(0.0))
                     .when(tr < 0, tr).when(tr >= 0, F.lit(0.0)),
        "product": tr * F.col("benchmark_return"),
    })


def return_ratio(mean_excess: Column, deviation: Column) -> Column:
    """Yearly mean excess return over a deviation: Sharpe over that of all returns, Sortino of the downside."""
    return math.sqrt(PERIODS_PER_YEAR) * mean_excess / floor_at(deviation, DENOMINATOR_FLOOR)


def beta_ratio(mean_product: Column, mean_return: Column, bench_mean: Column, bench_var: Column) -> Column:
    return clip((mean_product - mean_return * bench_mean) / floor_at(bench_var, DENOMINATOR_FLOOR), -5.0, 5.0)


def excess_return(settings: RiskSettings = DEFAULT_RISK) -> Column:
    return F.col("trading_return") - settings.risk_free_annual / PERIODS_PER_YEAR


def with_risk_ratios(traded: DataFrame, settings: dict[str, RiskSettings], unused: tuple[str, ...] = ()) -> DataFrame:
    """Adds the rolling ratios under each of the settings, with its key behind their names.

    ``traded`` comes from :func:`trading_returns`; its benchmark moments
    ``bench_mean`` and ``bench_var`` must carry the same suffixes.

    Rolling frames count trading rows.  They are worked out for a whole user at
    a time, in one pass over the rows for all settings.  Columns named in
    ``unused`` are left out.
    """
    needed = set()
    for s in settings.values():
        needed |= {("n", "trading_return", s.sharpe_window), ("mean", "trading_return", s.sharpe_window),
                   ("sd", "trading_return", s.sharpe_window), ("n", "downside", s.sharpe_window),
                   ("sd", "downside", s.sharpe_window), ("n", "trading_return", s.beta_window),
                   ("mean", "trading_return", s.beta_window), ("mean", "product", s.beta_window)}
    stats = with_trailing_stats(traded, "user_id", "trading_index", "is_trading", needed, unused)
    ratios = {}
    for suffix, s in settings.items():
        wide, narrow = s.sharpe_window, s.beta_window
        returns, downsides = F.col(f"n_trading_return_{wide}"), F.col(f"n_downside_{wide}")
        mean_excess = F.col(f"mean_trading_return_{wide}") - s.risk_free_annual / PERIODS_PER_YEAR
        beta = beta_ratio(F.col(f"mean_product_{narrow}"), F.col(f"mean_trading_return_{narrow}"),
                          F.col(f"bench_mean{suffix}"), F.col(f"bench_var{suffix}"))
        ratios |= {
            f"sharpe_ratio{suffix}": enforce_min_count(
                return_ratio(mean_excess, F.col(f"sd_trading_return_{wide}")), returns, minimum=s.sharpe_min_periods),
            f"sortino_ratio{suffix}": enforce_min_count(
                return_ratio(mean_excess, F.col(f"sd_downside_{wide}")), returns, downsides, minimum=s.sharpe_min_periods),
            f"portfolio_beta{suffix}": enforce_min_count(
                beta, F.col(f"n_trading_return_{narrow}"), minimum=s.beta_min_periods),
        }
    kept = [c for c in traded.columns if c not in unused]
    return stats.select(*kept, *[ratio.alias(name) for name, ratio in ratios.items()])


def trading_history(history: DataFrame, bench: DataFrame, settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Adds the benchmark, the trading-row returns and the rolling ratios.

    ``bench`` holds ``date, benchmark_return, bench_mean, bench_var`` for every trading date.
    """
    return with_risk_ratios(trading_returns(history, bench), {"": settings}).withColumn(
        "excess_return", excess_return(settings))


# ---------------------------------------------------------------- monthly aggregates

def last_non_null(c: str) -> Column:
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date")))


def portfolio_aggs() -> list[Column]:
    return [
        F.avg(daily_hhi()).alias("_hhi"),
        F.avg("cash_pct").alias("_cash"),
        F.avg("aum").alias("_avg_aum"),
        F.sum("num_trades_today").alias("_trades"),
        F.min_by("aum", "date").alias("_first_aum"),
        F.max_by("aum", "date").alias("_last_aum"),
    ]


def portfolio_projection() -> list[Column]:
    hhi = F.col("_hhi")
    first = F.col("_first_aum")
    return [
        hhi.alias("hhi"),
        F.least(1.0 / F.greatest(hhi, F.lit(1e-6)), F.lit(100.0)).alias("enp"),
        clip(F.col("_trades") / F.greatest(F.col("_avg_aum"), F.lit(1.0)), 0.0, 100.0).alias("turnover_rate"),
        F.col("_cash").alias("cash_drag"),
        clip((F.col("_last_aum") - first) / F.greatest(first, F.lit(1.0)), -1.0, 10.0).alias("aum_growth_mom"),
        F.col("_avg_aum").alias("avg_aum"),
    ]


def behavior_aggs() -> list[Column]:
    r, y = F.col("daily_return"), F.col("next_day_trades").cast("double")
    return [
        F.avg("num_trades_today").alias("_trade_frequency"),
        F.sum("weekend_trades").alias("_weekend_trades"),
        F.avg(r * y).alias("_m_ry"),
        F.avg(r).alias("_m_r"),
        F.avg(y).alias("_m_y"),
        F.stddev_samp(r).alias("_sd_r"),
        F.stddev_samp(y).alias("_sd_y"),
        F.count(r).alias("_n_r"),
        F.count(y).alias("_n_y"),
        F.max(F.col("jump").cast("int")).alias("_jump"),
    ]


def behavior_projection() -> list[Column]:
    spread = floor_at(F.col("_sd_r") * F.col("_sd_y"), DENOMINATOR_FLOOR)
    drs = clip((F.col("_m_ry") - F.col("_m_r") * F.col("_m_y")) / spread, -1.0, 1.0)
    drs_ok = (F.col("_n_r") >= 2) & (F.col("_n_y") >= 2) & (F.col("_jump") == 0)
    return [
        F.col("_trade_frequency").alias("trade_frequency"),
        F.when(drs_ok, drs).alias("drs"),
        F.col("_deposit_regularity").alias("deposit_regularity"),
        clip(F.col("_weekend_trades") / F.greatest(F.col("_trades"), F.lit(1)).cast("double"),
             0.0, 1.0).alias("weekend_trade_ratio"),
    ]


def range_aggs() -> list[Column]:
    return [
        F.count_if(F.col("is_trading")).alias("_trading_rows"),
        F.max("aum").alias("_max_aum"),
        F.min("aum").alias("_min_aum"),
    ]


def traded_rows() -> Column:
    """The month's trading rows with what :func:`with_month_end_ratios` reads: at most one for each trading date."""
    row = F.struct("trading_index", "trading_return", "downside", "product", "bench_mean", "bench_var")
    return F.collect_list(F.when(F.col("is_trading"), row)).alias("_traded")


def with_month_end_ratios(monthly: DataFrame, settings: RiskSettings) -> DataFrame:
    """Adds each rolling ratio's last value in the month, from the months' :func:`traded_rows`.

    The same ratios as :func:`with_risk_ratios`, but only the frames that a month ends with are worked out.
    A user's months travel as one row.
    """
    wide, narrow, least = settings.sharpe_window, settings.beta_window, settings.sharpe_min_periods
    mean = ("mean", "trading_return", wide)
    months = F.collect_list(F.struct(*[c for c in monthly.columns if c != "user_id"])).alias("_months")
    found = with_last_frames(monthly.groupBy("user_id").agg(months), "_months", "_traded", "trading_index", {
        "sharpe": LastFrame((("trading_return", wide, least),), (mean, ("sd", "trading_return", wide))),
        "sortino": LastFrame((("trading_return", wide, least), ("downside", wide, least)), (mean, ("sd", "downside", wide))),
        "beta": LastFrame((("trading_return", narrow, settings.beta_min_periods),),
                          (("mean", "product", narrow), ("mean", "trading_return", narrow)), ("bench_mean", "bench_var")),
    })
    daily_rate = settings.risk_free_annual / PERIODS_PER_YEAR
    return found.withColumns({
        "_sharpe": return_ratio(F.col("sharpe_mean_trading_return") - daily_rate, F.col("sharpe_sd_trading_return")),
        "_sortino": return_ratio(F.col("sortino_mean_trading_return") - daily_rate, F.col("sortino_sd_downside")),
        "_beta": beta_ratio(*[F.col(f"beta_{c}") for c in ("mean_product", "mean_trading_return", "bench_mean", "bench_var")]),
    })


def risk_projection() -> list[Column]:
    has_trading = F.col("_trading_rows") > 0
    drawdown = clip((F.col("_max_aum") - F.col("_min_aum")) / F.greatest(F.col("_max_aum"), F.lit(1.0)),
                    0.0, 1.0)
    return [
        F.when(has_trading, F.col("_sharpe")).alias("sharpe_ratio"),
        F.when(has_trading, F.col("_sortino")).alias("sortino_ratio"),
        F.when(has_trading, drawdown).alias("max_drawdown"),
        F.when(has_trading, F.col("_beta")).alias("portfolio_beta"),
    ]


def _with_month(daily: DataFrame) -> DataFrame:
    return daily if "month" in daily.columns else daily.withColumn("month", month_start("date"))


def portfolio_features(daily: DataFrame) -> DataFrame:
    """Concentration and size features per user-month (a plain hash aggregate)."""
    return (
        _with_month(daily.select(*_DAILY_INPUTS))
        .groupBy(*KEY)
        .agg(*portfolio_aggs())
        .select(*KEY, *portfolio_projection())
    )


def behavioral_features(daily: DataFrame) -> DataFrame:
    """Trading-behaviour features per user-month."""
    aggs = behavior_aggs() + gap_aggs() + [F.sum("num_trades_today").alias("_trades")]
    monthly = calendar_history(daily.select(*_DAILY_INPUTS)).groupBy(*KEY).agg(*aggs)
    return with_deposit_regularity(monthly).select(*KEY, *behavior_projection())


def risk_features(daily: DataFrame, bench: DataFrame, settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """Month-end Sharpe, Sortino and beta with the month's drawdown.

    One row per user-month having at least one trading row.  The moments in
    ``bench`` must be those of the settings' beta window.
    """
    traded = trading_returns(_with_month(daily.select("user_id", "date", "aum")), bench)
    monthly = traded.groupBy(*KEY).agg(*range_aggs(), traded_rows()).filter(F.col("_trading_rows") > 0)
    return with_month_end_ratios(monthly, settings).select(*KEY, *risk_projection())


def monthly_features(daily: DataFrame, bench: DataFrame, settings: RiskSettings = DEFAULT_RISK) -> DataFrame:
    """All fourteen features per user-month, in one pass over the daily rows.

    Risk columns are NULL on user-months without a trading row, exactly as a
    full join of the three groups would leave them.
    """
    # Only monthly rows go through Python, with the month's returns.
    history = calendar_history(trading_returns(daily.select(*_DAILY_INPUTS), bench))
    aggs = portfolio_aggs() + behavior_aggs() + gap_aggs() + range_aggs() + [traded_rows()]
    monthly = with_month_end_ratios(with_deposit_regularity(history.groupBy(*KEY).agg(*aggs)), settings)
    return monthly.select(*KEY, *portfolio_projection(), *behavior_projection(), *risk_projection())


def summed_up(history: DataFrame) -> DataFrame:
    """The fourteen features of each user-month from its daily rows with all their histories."""
    aggs = portfolio_aggs() + behavior_aggs() + range_aggs() + [
        F.max("deposit_regularity").alias("_deposit_regularity"),
        last_non_null("sharpe_ratio").alias("_sharpe"),
        last_non_null("sortino_ratio").alias("_sortino"),
        last_non_null("portfolio_beta").alias("_beta"),
    ]
    return history.groupBy(*KEY).agg(*aggs).select(
        *KEY, *portfolio_projection(), *behavior_projection(), *risk_projection()
    )
