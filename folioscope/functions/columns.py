"""Column expressions shared by every job.

Each helper returns a ``Column`` built only from Spark's own expressions, so
that callers stay inside whole-stage code generation and the optimizer sees
through every formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual risk-free rate and trading periods per year used by Sharpe and Sortino.
RISK_FREE_ANNUAL = 0.045
PERIODS_PER_YEAR = 252
# Floor applied to volatility and variance denominators.
DENOMINATOR_FLOOR = 1e-10
# A calendar-day return above this share counts as a deposit.
DEPOSIT_THRESHOLD = 0.02


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; in Spark ``NaN > 0`` is true, so rules must see NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value on one or both sides; a missing value stays missing.

    ``greatest``/``least`` skip NULLs (``least(NULL, 0)`` is 0), which would
    invent values, so this is written with ``when``.
    """
    c = col_of(c)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def floor_at(c: str | Column, lo: float) -> Column:
    """``max(c, lo)`` that keeps NULL as NULL."""
    return clip(c, lo=lo)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col_of(c), "month")


def is_weekend(date_col: str | Column) -> Column:
    """Saturday or Sunday; ``weekday`` counts Monday as 0."""
    return F.weekday(col_of(date_col)) >= 5


def daily_hhi(positions: str | Column = "num_positions",
              top_share: str | Column = "top_holding_pct") -> Column:
    """Herfindahl index with the holdings other than the largest equally weighted.

    ``n = num_positions`` and ``t = top_holding_pct``: 1 when ``n = 1``, else
    ``t^2 + (1 - t)^2 / (n - 1)`` bounded to [0, 1].
    """
    n = col_of(positions)
    t = col_of(top_share)
    rest = F.try_divide(F.pow(1 - t, 2), (n - 1).cast("double"))
    return F.when(n == 1, F.lit(1.0)).otherwise(clip(F.pow(t, 2) + rest, 0.0, 1.0))


def simple_return(value: Column, previous: Column) -> Column:
    """``value / previous - 1``; NULL when there is no previous value or it is 0."""
    return F.when(previous != 0, value / previous - 1)


def rise_from_zero(value: Column, previous: Column) -> Column:
    """True when the previous value is exactly 0 and this one is positive."""
    return F.coalesce((previous == 0) & (value > 0), F.lit(False))


def enforce_min_count(stat: Column, *counts: Column, minimum: int) -> Column:
    """Keep a rolling statistic only when every count reaches ``minimum``."""
    cond = None
    for c in counts:
        cond = (c >= minimum) if cond is None else (cond & (c >= minimum))
    return F.when(cond, stat)
