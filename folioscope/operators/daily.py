"""Day-level series behind the monthly features, exposed for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.columns import daily_hhi as hhi_expr
from folioscope.operators.features import calendar_history, excess_return, trading_history, trading_returns

PANEL_CARRIED = ("aum", "num_positions", "top_holding_pct", "cash_pct", "unrealized_pnl", "margin_used")


def daily_hhi(daily: DataFrame) -> DataFrame:
    return daily.select("user_id", "date", "num_positions", "top_holding_pct", hhi_expr().alias("daily_hhi"))


def calendar_returns(daily: DataFrame) -> DataFrame:
    return calendar_history(daily).select(
        "user_id", "date", "daily_return", "jump", "deposit", "next_day_trades", "weekend_trades"
    )


def deposit_events(daily: DataFrame) -> DataFrame:
    """Deposit days with the row gap since the user's previous deposit."""
    return (
        calendar_history(daily)
        .filter(F.col("deposit"))
        .select("user_id", "date", "row_number", "daily_return", "jump", "gap_rows")
    )


def trading_day_returns(daily: DataFrame, bench: DataFrame) -> DataFrame:
    return (
        trading_returns(daily, bench)
        .filter(F.col("is_trading"))
        .select("user_id", "date", "trading_return", "from_zero", excess_return().alias("excess_return"), "downside",
                "benchmark_return", "product")
    )


def daily_risk_series(daily: DataFrame, bench: DataFrame) -> DataFrame:
    return (
        trading_history(daily.select("user_id", "date", "aum"), bench)
        .filter(F.col("is_trading"))
        .select("user_id", "date", "sharpe_ratio", "sortino_ratio", "portfolio_beta")
    )


def daily_panel_fill(daily: DataFrame) -> DataFrame:
    """Each user's rows spread over every calendar day from its first to last date.

    Every prepared row is expanded over the days up to the user's next row:
    the first day is the row itself, later days are filled copies that carry
    the holdings forward with no trades and no realized P&L.  This needs only
    the window that finds the next date; no calendar grid is joined back.
    """
    w = Window.partitionBy("user_id").orderBy("date")
    next_date = F.lead("date").over(w)
    spans = daily.select(
        "*",
        F.sequence(F.col("date"), F.coalesce(F.date_sub(next_date, 1), F.col("date"))).alias("days"),
    )
    expanded = spans.select("*", F.posexplode("days").alias("offset", "day"))
    filled = F.col("offset") > 0
    return expanded.select(
        "user_id",
        F.col("day").alias("date"),
        *[F.col(c) for c in ("aum", "num_positions", "top_holding_pct", "cash_pct")],
        F.when(filled, F.lit(0.0)).otherwise(F.col("realized_pnl")).alias("realized_pnl"),
        "unrealized_pnl",
        F.when(filled, F.lit(0).cast("long")).otherwise(F.col("num_trades_today")).alias("num_trades_today"),
        "margin_used",
        filled.alias("filled"),
    )
